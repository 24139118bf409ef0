WITH lists AS (
    SELECT *, 'mb_infos' AS list_name, doc -> '$.data.mb_infos[*]' AS items FROM tz_lines
    UNION ALL
    SELECT *, 'relationPhone_infos' AS list_name, doc -> '$.data.relationPhone_infos[*]' AS items FROM tz_lines
)
SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    list_name,
    pos,
    e ->> 'phone_number' AS phone_number,
    if(list_name = 'mb_infos', e ->> 'describle', NULL) AS describle,
    if(list_name = 'mb_infos', NULL, e ->> 'phone_number_location') AS phone_number_location,
    if(list_name = 'mb_infos', NULL, e ->> 'operator_type') AS operator_type,
    if(list_name = 'mb_infos', NULL, e ->> 'recent_time') AS recent_time
FROM (SELECT *, generate_subscripts(items, 1)::INTEGER - 1 AS pos, unnest(items) AS e FROM lists)
