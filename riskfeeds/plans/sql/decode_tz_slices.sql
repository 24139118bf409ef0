WITH lists AS (
    SELECT *, 'eveSums' AS list_name, phone -> '$.credit_info.eveSums[*]' AS items FROM own_phones
    UNION ALL
    SELECT *, 'platform_Infos' AS list_name, phone -> '$.credit_info.platform_Infos[*]' AS items FROM own_phones
    UNION ALL
    SELECT *, 'refInfos' AS list_name, phone -> '$.credit_info.refInfos[*]' AS items FROM own_phones
),
elements AS (
    SELECT
        *,
        if(list_name = 'eveSums', e, NULL) AS sums,
        if(list_name = 'platform_Infos', e, NULL) AS counts,
        if(list_name = 'refInfos', e, NULL) AS levels
    FROM (SELECT *, generate_subscripts(items, 1)::INTEGER - 1 AS pos, unnest(items) AS e FROM lists)
)
SELECT
    line_id, idCard, phone_pos, list_name, pos,
    e ->> 'slice_name' AS slice_name,
    try_cast(regexp_extract((sums -> 'apply_request_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_request_sum,
    try_cast(regexp_extract((sums -> 'apply_reject_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_reject_sum,
    try_cast(regexp_extract((sums -> 'verif_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS verif_sum,
    try_cast(regexp_extract((sums -> 'register_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS register_sum,
    try_cast(regexp_extract((sums -> 'repay_fail_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_fail_sum,
    try_cast(regexp_extract((sums -> 'repay_remind_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_remind_sum,
    try_cast(regexp_extract((sums -> 'overdue_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_sum,
    try_cast(regexp_extract((sums -> 'loan_offer_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS loan_offer_sum,
    try_cast(regexp_extract((sums -> 'overdue_repay_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_repay_sum,
    try_cast(regexp_extract((counts -> 'apply_request_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
        AS apply_request_count,
    try_cast(regexp_extract((counts -> 'repay_fail_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_fail_count,
    try_cast(regexp_extract((counts -> 'apply_reject_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_reject_count,
    try_cast(regexp_extract((counts -> 'verif_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS verif_count,
    try_cast(regexp_extract((counts -> 'repay_remind_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_remind_count,
    try_cast(regexp_extract((counts -> 'loan_offer_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS loan_offer_count,
    try_cast(regexp_extract((counts -> 'overdue_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_count,
    try_cast(regexp_extract((counts -> 'overdue_replay_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
        AS overdue_replay_count,
    try_cast(regexp_extract((counts -> 'register_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS register_count,
    levels ->> 'max_repay_amount_level' AS max_repay_amount_level,
    levels ->> 'ave_apply_request_amount_level' AS ave_apply_request_amount_level,
    levels ->> 'max_overdue_amount_level' AS max_overdue_amount_level,
    levels ->> 'ave_overdue_repay_amount_level' AS ave_overdue_repay_amount_level,
    levels ->> 'ave_loan_offer_amount_level' AS ave_loan_offer_amount_level,
    levels ->> 'max_overdue_delay_level' AS max_overdue_delay_level,
    levels ->> 'max_overdue_repay_amount_level' AS max_overdue_repay_amount_level,
    levels ->> 'max_loan_offer_amount_level' AS max_loan_offer_amount_level,
    levels ->> 'ave_overdue_repay_delay_level' AS ave_overdue_repay_delay_level,
    levels ->> 'max_apply_request_amount_level' AS max_apply_request_amount_level,
    levels ->> 'ave_overdue_amount_level' AS ave_overdue_amount_level,
    levels ->> 'ave_repay_amount_level' AS ave_repay_amount_level,
    levels ->> 'ave_overdue_delay_level' AS ave_overdue_delay_level,
    levels ->> 'max_overdue_repay_delay_level' AS max_overdue_repay_delay_level
FROM elements
