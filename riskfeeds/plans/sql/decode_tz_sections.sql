WITH lists AS (SELECT *, phone -> '$.credit_info.sections[*]' AS items FROM own_phones)
SELECT
    line_id,
    idCard,
    phone_pos,
    phone ->> 'phone_number' AS phone_number,
    pos,
    e ->> 'section_name' AS section_name,
    try_cast(regexp_extract((e -> 'apply_request_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_request_count,
    try_cast(regexp_extract((e -> 'repay_fail_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_fail_count,
    try_cast(regexp_extract((e -> 'verif_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS verif_count,
    try_cast(regexp_extract((e -> 'overdue_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_count,
    try_cast(regexp_extract((e -> 'register_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS register_count,
    try_cast(regexp_extract((e -> 'overdue_repay_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_repay_count,
    try_cast(regexp_extract((e -> 'apply_reject_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_reject_count,
    try_cast(regexp_extract((e -> 'repay_remind_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_remind_count,
    try_cast(regexp_extract((e -> 'loan_offer_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS loan_offer_count,
    e ->> 'overdue_repay_maxdelay_level' AS overdue_repay_maxdelay_level,
    e ->> 'overdue_repay_average_level' AS overdue_repay_average_level,
    e ->> 'overdue_average_level' AS overdue_average_level,
    e ->> 'repay_remind_average_level' AS repay_remind_average_level,
    e ->> 'apply_request_average_level' AS apply_request_average_level,
    e ->> 'repay_fail_average_level' AS repay_fail_average_level,
    e ->> 'overdue_maxdelay_level' AS overdue_maxdelay_level,
    e ->> 'loan_offer_average_level' AS loan_offer_average_level
FROM (SELECT *, generate_subscripts(items, 1)::INTEGER - 1 AS pos, unnest(items) AS e FROM lists)
