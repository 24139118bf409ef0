WITH newest AS (
    SELECT
        realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
        tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
    FROM ja_latest_valid
    JOIN tz_latest_valid USING (idCard)
    JOIN br_latest_valid USING (idCard)
)
SELECT
    n.*,
    if(o.idCard IS NULL, 'inserted', 'replaced') AS action,
    CASE WHEN o.idCard IS NOT NULL THEN
        (n.realName IS DISTINCT FROM o.realName)::INTEGER
        + (n.regfirsttime IS DISTINCT FROM o.regfirsttime)::INTEGER
        + (n.loan_offer_sum IS DISTINCT FROM o.loan_offer_sum)::INTEGER
        + (n.verif_count IS DISTINCT FROM o.verif_count)::INTEGER
        + (n.ave_repay_amount_level IS DISTINCT FROM o.ave_repay_amount_level)::INTEGER
        + (n.tot_mons_str IS DISTINCT FROM o.tot_mons_str)::INTEGER
        + (n.oth_orgnum_str IS DISTINCT FROM o.oth_orgnum_str)::INTEGER
        + (n.m12_nsloan_orgnum_str IS DISTINCT FROM o.m12_nsloan_orgnum_str)::INTEGER
        + (n.m12_night_allnum_str IS DISTINCT FROM o.m12_night_allnum_str)::INTEGER
    END AS changed_fields
FROM newest AS n
LEFT JOIN last_archived AS o ON o.idCard = n.idCard
UNION ALL
SELECT * EXCLUDE (line_id, landed_at), 'kept', NULL
FROM last_archived
ANTI JOIN newest USING (idCard)
