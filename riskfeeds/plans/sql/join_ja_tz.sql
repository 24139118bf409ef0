SELECT realName, idCard, regfirsttime, loan_offer_sum, verif_count, ave_repay_amount_level
FROM ja_valid
JOIN tz_valid USING (idCard)
