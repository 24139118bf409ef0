WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY score_s) - 1) // count(*) OVER () AS decile
    FROM tz_latest_record
    WHERE score_s IS NOT NULL AND overdue_sum IS NOT NULL
),
deciles AS (
    SELECT
        decile::INTEGER AS decile,
        min(score_s) AS min_score,
        max(score_s) AS max_score,
        count(*) AS applicants,
        count(*) FILTER (overdue_sum > 0) AS overdue
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    overdue / applicants AS overdue_rate,
    sum(overdue) OVER (ORDER BY decile) / nullif(sum(overdue) OVER (), 0) AS cum_overdue_share,
    sum(applicants - overdue) OVER (ORDER BY decile) / nullif(sum(applicants - overdue) OVER (), 0)
        AS cum_other_share
FROM deciles
