SELECT
    line_id,
    idCard,
    landed_at,
    count(*) OVER (applicant RANGE INTERVAL 1 DAY PRECEDING) AS last_1d,
    count(*) OVER (applicant RANGE INTERVAL 7 DAYS PRECEDING) AS last_7d,
    count(*) OVER (applicant RANGE INTERVAL 30 DAYS PRECEDING) AS last_30d,
    max(landed_at) OVER (applicant RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous_landed_at
FROM br_checked
WHERE idCard <> ''
WINDOW applicant AS (PARTITION BY idCard ORDER BY landed_at)
