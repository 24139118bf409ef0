WITH carriers AS (
    SELECT nullif(province, '') AS province, nullif(city, '') AS city, nullif(isp, '') AS isp
    FROM carriers_checked
    WHERE reason IS NULL
),
levels AS (
    SELECT (3 - bit_count(grouping(province, city, isp)))::INTEGER AS depth, province, city, isp, count(*) AS lines
    FROM carriers
    GROUP BY ROLLUP (province, city, isp)
    HAVING count(*) > 0
)
SELECT
    *,
    lines / sum(lines) OVER (PARTITION BY depth, if(depth > 1, province, NULL), if(depth > 2, city, NULL))
        AS share_of_parent
FROM levels
