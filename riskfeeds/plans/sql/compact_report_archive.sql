SELECT
    realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str,
    count(*) AS copies,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM archived
GROUP BY ALL
