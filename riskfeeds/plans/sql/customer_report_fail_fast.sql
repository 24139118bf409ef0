WITH totals AS (
    SELECT
        (SELECT count(*) FROM triples) AS report_rows,
        (SELECT count(reason) FROM ja_checked)
            + (SELECT count(reason) FROM tz_checked)
            + (SELECT count(reason) FROM br_checked) AS invalid_lines
)
SELECT 'raw' AS attempt, invalid_lines > 0 AS aborted, if(invalid_lines > 0, 0, report_rows) AS rows_added
FROM totals
UNION ALL
SELECT 'repaired', false, report_rows
FROM totals
