SELECT
    feed,
    line_id,
    landed_at,
    doc ->> 'rs_product_name' AS rs_product_name,
    doc ->> 'swift_number' AS swift_number,
    doc ->> 'code' AS code,
    doc ->> 'flag_specialList_c' AS flag_specialList_c,
    doc ->> 'rs_strategy_id' AS rs_strategy_id
FROM special_lines
WHERE doc IS NOT NULL
