SELECT score_s, score_l, name, idcard_location, idcard, phone_number_location, phone_number, operator_type
FROM profiles_checked
WHERE reason IS NULL
