SELECT
    realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str,
    j.line_id AS ja_line_id, t.line_id AS tz_line_id, b.line_id AS br_line_id
FROM ja_latest_valid AS j
FULL JOIN tz_latest_valid AS t USING (idCard)
FULL JOIN br_latest_valid AS b USING (idCard)
