SELECT
    j.line_id AS ja_line_id, t.line_id AS tz_line_id, b.line_id AS br_line_id,
    j.landed_at AS ja_at, t.landed_at AS tz_at, b.landed_at AS br_at,
    realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
FROM ja_valid AS j
JOIN tz_valid AS t USING (idCard)
JOIN br_valid AS b USING (idCard)
