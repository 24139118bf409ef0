SELECT line_id, idCard, loan_offer_sum, verif_count, ave_repay_amount_level
FROM tz_valid
