SELECT
    left(realName, 1) || repeat('*', length(realName) - 1) AS masked_name,
    if(idCard = '', '', sha256('demo-salt:' || idCard)) AS id_token,
    regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level,
    tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
FROM archived
