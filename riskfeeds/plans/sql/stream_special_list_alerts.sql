SELECT line_id, landed_at, swift_number, rs_strategy_id, rs_product_name
FROM special_checks
WHERE flag_specialList_c = '1'
QUALIFY coalesce(swift_number, '') = ''
    OR row_number() OVER (PARTITION BY swift_number ORDER BY landed_at, line_id) = 1
