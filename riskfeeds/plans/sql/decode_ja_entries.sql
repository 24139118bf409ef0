WITH lists AS (
    SELECT line_id, doc, 'RSL' AS list_name, doc -> '$.data.RSL[*]' AS items FROM ja_lines
    UNION ALL
    SELECT line_id, doc, 'ECL' AS list_name, doc -> '$.data.ECL[*]' AS items FROM ja_lines
)
SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    list_name,
    pos,
    if(list_name = 'RSL', e ->> '$.RS.code', e ->> 'code') AS code,
    if(list_name = 'RSL', e ->> '$.RS.desc', NULL) AS description,
    e ->> 'IFT' AS IFT
FROM (SELECT *, generate_subscripts(items, 1)::INTEGER - 1 AS pos, unnest(items) AS e FROM lists)
