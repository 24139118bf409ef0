WITH applicants AS (
    SELECT
        decision, loan_offer_sum, verif_count, ave_repay_amount_level,
        tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
    FROM tz_latest_valid
    JOIN br_latest_valid USING (idCard)
    WHERE decision IN ('accept', 'review', 'reject')
),
bins AS (
    SELECT
        feature,
        feature_value,
        count(*) FILTER (decision <> 'reject') AS goods,
        count(*) FILTER (decision = 'reject') AS bads
    FROM applicants UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE (decision))))
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (goods + 0.5) / (sum(goods) OVER same_feature + 0.5 * count(*) OVER same_feature) AS g,
        (bads + 0.5) / (sum(bads) OVER same_feature + 0.5 * count(*) OVER same_feature) AS b
    FROM bins
    WINDOW same_feature AS (PARTITION BY feature)
)
SELECT
    feature, feature_value, goods, bads,
    ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
