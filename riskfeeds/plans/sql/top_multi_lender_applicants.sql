WITH activity AS (
    SELECT
        nullif(doc ->> '$.data.ISPNUM.province', '') AS province,
        idCard,
        try_cast(regexp_extract(stats ->> '$.TJXX_90d.appplatforms', '^[0-9]{1,9}$') AS INTEGER) AS appplatforms,
        try_cast(regexp_extract(stats ->> '$.TJXX_90d.apptimes', '^[0-9]{1,9}$') AS INTEGER) AS apptimes,
        try_cast(regexp_extract(stats ->> '$.TJXX_90d.appmoney', '^[0-9]{1,9}$') AS INTEGER) AS appmoney
    FROM ja_latest_valid
)
SELECT
    province,
    row_number() OVER (PARTITION BY province ORDER BY appplatforms DESC, appmoney DESC NULLS LAST, idCard)::INTEGER
        AS place,
    idCard, appplatforms, apptimes, appmoney::BIGINT AS appmoney
FROM activity
WHERE appplatforms > 0
QUALIFY place <= 20
