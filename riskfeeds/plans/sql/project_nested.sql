SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    doc ->> '$.data.ISPNUM.province' AS province,
    doc ->> '$.data.ISPNUM.city' AS city,
    doc ->> '$.data.ISPNUM.isp' AS isp
FROM ja_lines
WHERE doc IS NOT NULL
