SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    generate_subscripts(doc -> '$.data.mb_infos[*]', 1)::INTEGER - 1 AS phone_pos,
    unnest(doc -> '$.data.mb_infos[*]') AS phone
FROM tz_lines
