SELECT DISTINCT ON (b.line_id)
    b.line_id AS br_line_id, b.landed_at, j.line_id AS ja_line_id, t.line_id AS tz_line_id,
    realName, b.idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
FROM br_valid AS b
LEFT JOIN ja_valid AS j ON j.idCard = b.idCard AND j.landed_at <= b.landed_at
LEFT JOIN tz_valid AS t ON t.idCard = b.idCard AND t.landed_at <= b.landed_at
WHERE b.idCard <> ''
ORDER BY j.landed_at DESC, j.line_id DESC, t.landed_at DESC, t.line_id DESC
