SELECT 'ja_responses' AS feed, count(*) AS valid_lines FROM ja_valid
UNION ALL SELECT 'tz_responses', count(*) FROM tz_valid
UNION ALL SELECT 'br_responses', count(*) FROM br_valid
