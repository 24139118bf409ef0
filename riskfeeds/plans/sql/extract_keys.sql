SELECT
    line_id,
    doc ->> 'swift_number' AS swift_number,
    doc ->> 'flag_specialList_c' AS flag_specialList_c,
    doc ->> 'sl_id_arrears' AS sl_id_arrears,
    doc ->> 'sl_cell_arrears' AS sl_cell_arrears,
    doc ->> 'from_cache' AS from_cache
FROM special_lines
WHERE doc IS NOT NULL
