WITH stamped AS (
    SELECT *, regexp_extract(doc ->> '$.data.report_info.time', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS stamp
    FROM tz_checked
),
returning_applicants AS (
    SELECT
        first(score_s ORDER BY stamp, landed_at, line_id)::BIGINT AS first_score,
        last(score_s ORDER BY stamp, landed_at, line_id)::BIGINT AS last_score
    FROM stamped
    WHERE idCard <> '' AND score_s IS NOT NULL AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY idCard
    HAVING count(DISTINCT stamp) > 1
)
SELECT
    floor(first_score / 50)::BIGINT * 50 AS from_band,
    floor(last_score / 50)::BIGINT * 50 AS to_band,
    count(*) AS applicants,
    avg(last_score - first_score) AS mean_change,
    count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
FROM returning_applicants
GROUP BY from_band, to_band
