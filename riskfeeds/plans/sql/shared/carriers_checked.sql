SELECT
    *,
    doc ->> '$.ISPNUM.city' AS city,
    doc ->> '$.ISPNUM.isp' AS isp,
    doc ->> '$.ISPNUM.province' AS province,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.ISPNUM') IS DISTINCT FROM 'OBJECT' THEN 'no_carrier'
    END AS reason
FROM ja_payload_lines
