WITH calendar AS (
    SELECT feed, unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM all_lines
    GROUP BY feed
)
SELECT
    c.feed,
    day,
    count(DISTINCT file_name) AS files,
    count(line) AS lines,
    coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes,
    count(line) - count(doc) AS malformed,
    count(*) FILTER ((doc ->> 'code') <> '00') AS failed_calls
FROM calendar AS c
LEFT JOIN all_lines AS l ON l.feed = c.feed AND l.landed_at::DATE = c.day
GROUP BY ALL
