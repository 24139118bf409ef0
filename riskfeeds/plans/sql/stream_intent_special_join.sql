SELECT
    i.line_id AS intent_line_id, s.line_id AS special_line_id,
    i.swift_number, i.rs_product_name, i.rs_Rule_decision, s.flag_specialList_c
FROM intents AS i
LEFT JOIN special_checks AS s
    ON s.swift_number = nullif(i.swift_number, '')
    AND s.landed_at BETWEEN i.landed_at - INTERVAL 6 HOURS AND i.landed_at + INTERVAL 6 HOURS
