SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    doc ->> '$.data.mb_infos[0].phone_number' AS phone_number,
    doc ->> '$.data.mb_infos[0].describle' AS describle
FROM tz_lines
WHERE doc IS NOT NULL
