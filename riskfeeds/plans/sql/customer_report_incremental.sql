SELECT
    realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str,
    strftime(greatest(ja_at, tz_at, br_at), '%Y-%m') AS run_month
FROM triples
