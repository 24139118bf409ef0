WITH gaps AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY idCard ORDER BY landed_at) AS gap
    FROM br_checked
    WHERE idCard <> ''
),
sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 6 HOURS) OVER (PARTITION BY idCard ORDER BY landed_at) AS session
    FROM gaps
)
SELECT
    idCard,
    min(landed_at) AS first_at,
    max(landed_at) AS last_at,
    count(*) AS lines,
    count(*) FILTER (decision = 'reject') AS rejected
FROM sessions
GROUP BY idCard, session
HAVING count(*) >= 3
