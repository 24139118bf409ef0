SELECT
    feed,
    line_id,
    left(feed, 2) AS provider,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN provider <> 'br' AND keys && ['idCard', 'realName', 'mobile'] THEN 'envelope'
        WHEN provider <> 'br' AND keys && ['code', 'msg', 'data'] THEN 'short_envelope'
        WHEN provider = 'ja' AND keys && ['ISPNUM', 'RSL', 'ECL'] THEN 'payload'
        WHEN provider = 'tz' AND keys && ['mb_infos', 'basic_info', 'report_info'] THEN 'payload'
        WHEN provider = 'br' AND keys && ['idCard', 'ApplyLoanStr', 'RiskStrategy'] THEN 'nested'
        WHEN provider = 'br' AND list_bool_or([regexp_matches(k, '^(als|rs)_') FOR k IN keys]) THEN 'flat'
        ELSE 'unknown'
    END AS shape
FROM (
    SELECT *, [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) <> 'NULL'] AS keys
    FROM all_lines
    WHERE feed <> 'br_special_flat'
)
