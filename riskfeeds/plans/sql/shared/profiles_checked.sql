SELECT
    *,
    try_cast(regexp_extract((doc -> 'score_s')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_s,
    try_cast(regexp_extract((doc -> 'score_l')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_l,
    doc ->> '$.basic_info.name' AS name,
    doc ->> '$.basic_info.idcard_location' AS idcard_location,
    doc ->> '$.basic_info.idcard' AS idcard,
    doc ->> '$.basic_info.phone_number_location' AS phone_number_location,
    doc ->> '$.basic_info.phone_number' AS phone_number,
    doc ->> '$.basic_info.operator_type' AS operator_type,
    doc ->> '$.report_info.time' AS stamp,
    try_strptime(regexp_extract(stamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS report_time,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.basic_info') IS DISTINCT FROM 'OBJECT' THEN 'no_basic_info'
        WHEN (doc ->> 'score_s') IS NOT NULL AND score_s IS NULL THEN 'bad_score'
        WHEN (doc ->> 'score_l') IS NOT NULL AND score_l IS NULL THEN 'bad_score'
    END AS reason
FROM tz_payload_lines
