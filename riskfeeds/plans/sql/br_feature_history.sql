WITH marked AS (
    SELECT *, [tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str] AS state
    FROM br_valid
    WHERE idCard <> ''
),
changed AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY idCard ORDER BY landed_at, line_id) AS opens
    FROM marked
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY idCard ORDER BY landed_at, line_id)::INTEGER AS version
    FROM changed
)
SELECT
    idCard, version, tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str,
    min(landed_at) AS valid_from,
    lead(min(landed_at)) OVER (PARTITION BY idCard ORDER BY version) AS valid_to,
    count(*) AS lines
FROM numbered
GROUP BY idCard, version, tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
