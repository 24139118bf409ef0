SELECT
    feed,
    line_id,
    landed_at,
    doc ->> 'swift_number' AS swift_number,
    doc ->> 'als_m12_cell_nbank_night_allnum' AS als_m12_cell_nbank_night_allnum,
    doc ->> 'als_lst_cell_nbank_consnum' AS als_lst_cell_nbank_consnum,
    doc ->> 'als_m12_id_nbank_cf_orgnum' AS als_m12_id_nbank_cf_orgnum,
    doc ->> 'als_m12_id_nbank_max_monnum' AS als_m12_id_nbank_max_monnum,
    doc ->> 'als_m12_cell_bank_tra_orgnum' AS als_m12_cell_bank_tra_orgnum,
    doc ->> 'als_lst_cell_nbank_inteday' AS als_lst_cell_nbank_inteday,
    doc ->> 'rs_Rule_decision' AS rs_Rule_decision,
    doc ->> 'rs_product_type' AS rs_product_type,
    doc ->> 'rs_scene' AS rs_scene,
    doc ->> 'rs_product_name' AS rs_product_name
FROM intent_lines
WHERE doc IS NOT NULL
