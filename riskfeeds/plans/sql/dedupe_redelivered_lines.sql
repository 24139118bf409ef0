SELECT
    feed,
    first(line_id ORDER BY landed_at, line_id) AS line_id,
    min(landed_at) AS landed_at,
    count(*) AS deliveries,
    max(landed_at) AS last_landed_at
FROM response_lines
GROUP BY feed, line
