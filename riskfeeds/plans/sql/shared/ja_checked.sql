SELECT
    *,
    doc ->> 'realName' AS realName,
    doc ->> 'idCard' AS idCard,
    stats ->> '$.TJXX_90d.regfirsttime' AS regfirsttime,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN description IS NULL THEN 'no_result'
        WHEN stats IS NULL THEN 'bad_stats'
        WHEN json_type(stats, '$.TJXX_90d') IS DISTINCT FROM 'OBJECT' THEN 'no_period'
    END AS reason
FROM (
    SELECT
        *,
        doc ->> '$.data.RSL[0].RS.desc' AS description,
        try(CASE WHEN json_type(description) = 'OBJECT' THEN description::JSON END) AS stats
    FROM ja_lines
)
