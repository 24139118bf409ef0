SELECT
    feed,
    line_id,
    envelope ->> 'msg' AS msg,
    envelope ->> 'realName' AS realName,
    envelope ->> 'code' AS code,
    envelope ->> 'idCard' AS idCard,
    envelope ->> 'mobile' AS mobile,
    payload ->> '$.ISPNUM.province' AS province,
    payload ->> '$.ISPNUM.city' AS city,
    payload ->> '$.ISPNUM.isp' AS isp,
    coalesce(json_array_length(payload, '$.RSL'), 0)::INTEGER AS results,
    coalesce(json_array_length(payload, '$.ECL'), 0)::INTEGER AS errors
FROM (
    SELECT *, doc AS envelope, doc -> 'data' AS payload FROM ja_lines
    UNION ALL SELECT *, NULL, doc FROM ja_payload_lines
)
WHERE doc IS NOT NULL
