SELECT feed, city AS c1, isp AS c2, province AS c3
FROM carriers_checked
WHERE reason IS NULL
UNION ALL BY NAME
SELECT
    feed,
    score_s::VARCHAR AS c1, score_l::VARCHAR AS c2, name AS c3, idcard_location AS c4, idcard AS c5,
    phone_number_location AS c6, phone_number AS c7, operator_type AS c8
FROM profiles_checked
WHERE reason IS NULL
UNION ALL BY NAME
SELECT
    feed,
    als_m12_cell_nbank_night_allnum AS c1, als_lst_cell_nbank_consnum AS c2,
    als_m12_id_nbank_cf_orgnum AS c3, als_m12_id_nbank_max_monnum AS c4,
    als_m12_cell_bank_tra_orgnum AS c5, als_lst_cell_nbank_inteday AS c6, rs_Rule_decision AS c7,
    rs_product_type AS c8, rs_scene AS c9, rs_product_name AS c10
FROM intents
UNION ALL BY NAME
SELECT feed, rs_product_name AS c1, swift_number AS c2, code AS c3, flag_specialList_c AS c4, rs_strategy_id AS c5
FROM special_checks
