WITH features AS (
    SELECT landed_at, 'regfirsttime' AS feature, regfirsttime AS value FROM ja_valid
    UNION ALL SELECT landed_at, 'loan_offer_sum', loan_offer_sum FROM tz_valid
    UNION ALL SELECT landed_at, 'verif_count', verif_count FROM tz_valid
    UNION ALL SELECT landed_at, 'ave_repay_amount_level', ave_repay_amount_level FROM tz_valid
    UNION ALL SELECT landed_at, 'tot_mons_str', tot_mons_str FROM br_valid
    UNION ALL SELECT landed_at, 'oth_orgnum_str', oth_orgnum_str FROM br_valid
    UNION ALL SELECT landed_at, 'm12_nsloan_orgnum_str', m12_nsloan_orgnum_str FROM br_valid
    UNION ALL SELECT landed_at, 'm12_night_allnum_str', m12_night_allnum_str FROM br_valid
),
counted AS (
    SELECT *, strftime(landed_at, '%Y-%m') AS month, count(*) OVER (PARTITION BY feature, month, value) AS alike
    FROM features
)
SELECT
    feature,
    month,
    count(*) AS lines,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) FILTER (value <> '') AS distinct_values,
    first(value ORDER BY alike DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(alike) FILTER (value <> ''), 0) AS top_lines
FROM counted
GROUP BY ALL
