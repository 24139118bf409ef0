SELECT
    line_id,
    reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'cell', 'nbank', 'night_allnum'], lambda v, k: try(v ->> k))
        AS als_m12_cell_nbank_night_allnum,
    reduce([doc::TEXT, 'ApplyLoanStr', 'lst', 'cell', 'nbank', 'consnum'], lambda v, k: try(v ->> k))
        AS als_lst_cell_nbank_consnum,
    reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'id', 'nbank', 'cf_orgnum'], lambda v, k: try(v ->> k))
        AS als_m12_id_nbank_cf_orgnum,
    reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'id', 'nbank', 'max_monnum'], lambda v, k: try(v ->> k))
        AS als_m12_id_nbank_max_monnum,
    reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'cell', 'bank', 'tra_orgnum'], lambda v, k: try(v ->> k))
        AS als_m12_cell_bank_tra_orgnum,
    reduce([doc::TEXT, 'ApplyLoanStr', 'lst', 'cell', 'nbank', 'inteday'], lambda v, k: try(v ->> k))
        AS als_lst_cell_nbank_inteday,
    reduce([doc::TEXT, 'RiskStrategy', 'Rule', 'decision'], lambda v, k: try(v ->> k)) AS rs_Rule_decision,
    reduce([doc::TEXT, 'RiskStrategy', 'product_type'], lambda v, k: try(v ->> k)) AS rs_product_type,
    reduce([doc::TEXT, 'RiskStrategy', 'scene'], lambda v, k: try(v ->> k)) AS rs_scene,
    reduce([doc::TEXT, 'RiskStrategy', 'product_name'], lambda v, k: try(v ->> k)) AS rs_product_name
FROM br_lines
WHERE doc IS NOT NULL
