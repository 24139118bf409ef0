WITH RECURSIVE walk AS (
    SELECT feed, line_id, landed_at, unnest(json_keys(doc)) AS path, unnest(doc -> '$.*') AS value
    FROM response_lines
    UNION ALL
    SELECT
        feed,
        line_id,
        landed_at,
        path || coalesce('.' || unnest(json_keys(value)), '[]'),
        unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM walk
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT
    feed,
    path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    count(DISTINCT line_id) AS lines,
    min(landed_at) AS first_seen,
    max(landed_at) AS last_seen
FROM walk
GROUP BY ALL
