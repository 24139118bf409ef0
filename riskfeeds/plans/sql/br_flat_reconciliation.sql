WITH nested AS (
    SELECT *
    FROM (SELECT swift_number, COLUMNS('^als_') FROM br_calls JOIN nested_intents USING (line_id))
    UNPIVOT INCLUDE NULLS (nested_value FOR metric IN (COLUMNS('^als_')))
),
flat AS (
    SELECT *
    FROM (
        SELECT DISTINCT ON (swift_number) swift_number, COLUMNS('^als_')
        FROM intents
        ORDER BY landed_at DESC, line_id DESC
    )
    UNPIVOT INCLUDE NULLS (flat_value FOR metric IN (COLUMNS('^als_')))
)
SELECT swift_number, metric, nested_value, flat_value
FROM nested
JOIN flat USING (swift_number, metric)
WHERE nested_value IS DISTINCT FROM flat_value
