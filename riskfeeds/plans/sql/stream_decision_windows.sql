SELECT
    window_start,
    rs_product_name,
    count(*) AS lines,
    count(*) FILTER (lower(rs_Rule_decision) IN ('accept', 'review', 'reject')) AS decided,
    count(*) FILTER (lower(rs_Rule_decision) = 'reject') AS rejected,
    rejected / nullif(decided, 0) AS reject_rate
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM intents
)
GROUP BY window_start, rs_product_name
