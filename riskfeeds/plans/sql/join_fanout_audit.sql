SELECT
    idCard,
    count(DISTINCT ja_line_id) AS ja_lines,
    count(DISTINCT tz_line_id) AS tz_lines,
    count(DISTINCT br_line_id) AS br_lines,
    count(*) AS report_rows,
    count(*) / (SELECT count(*) FROM triples) AS share
FROM triples
GROUP BY idCard
HAVING count(*) > 1
