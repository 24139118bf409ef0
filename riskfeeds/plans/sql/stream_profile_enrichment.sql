SELECT
    p.line_id, p.idcard, score_s, score_l, a.landed_at AS archived_at,
    regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
FROM profiles_checked AS p
LEFT JOIN last_archived AS a ON a.idCard = p.idcard
WHERE json_type(doc, '$.basic_info') = 'OBJECT'
