SELECT
    line_id,
    doc ->> 'swift_number' AS swift_number,
    unnest(regexp_extract(key, '^als_([^_]+)_([^_]+)_([^_]+)_(.+)$', ['period', 'matched_by', 'lender', 'metric'])),
    value
FROM (SELECT *, unnest(json_keys(doc)) AS key, unnest(doc ->> '$.*') AS value FROM intent_lines)
WHERE regexp_full_match(key, 'als(_[^_]+){3}_.+')
