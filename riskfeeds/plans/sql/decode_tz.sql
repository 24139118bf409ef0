SELECT
    feed,
    line_id,
    envelope ->> 'msg' AS msg,
    envelope ->> 'realName' AS realName,
    envelope ->> 'code' AS code,
    envelope ->> 'idCard' AS idCard,
    envelope ->> 'mobile' AS mobile,
    envelope ->> 'token' AS token,
    try_cast(regexp_extract((payload -> 'score_s')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_s,
    try_cast(regexp_extract((payload -> 'score_l')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_l,
    payload ->> 'version' AS version,
    payload ->> '$.report_info.time' AS report_time,
    payload ->> '$.report_info.report_no' AS report_no,
    payload ->> '$.basic_info.name' AS basic_name,
    payload ->> '$.basic_info.idcard' AS basic_idcard,
    payload ->> '$.basic_info.idcard_location' AS basic_idcard_location,
    payload ->> '$.basic_info.phone_number' AS basic_phone_number,
    payload ->> '$.basic_info.phone_number_location' AS basic_phone_number_location,
    payload ->> '$.basic_info.operator_type' AS basic_operator_type,
    coalesce(json_array_length(payload, '$.mb_infos'), 0)::INTEGER AS phones,
    coalesce(json_array_length(payload, '$.relationPhone_infos'), 0)::INTEGER AS related_phones
FROM (
    SELECT *, doc AS envelope, doc -> 'data' AS payload FROM tz_lines
    UNION ALL SELECT *, NULL, doc FROM tz_payload_lines
)
WHERE doc IS NOT NULL
