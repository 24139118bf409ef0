WITH lists AS (
    SELECT *, doc -> '$.data.mb_infos[0].credit_info.eveSums[*]' AS items FROM tz_lines WHERE doc IS NOT NULL
)
SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    e ->> 'slice_name' AS slice_name,
    try_cast(regexp_extract((e -> 'apply_request_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_request_sum,
    try_cast(regexp_extract((e -> 'apply_reject_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS apply_reject_sum,
    try_cast(regexp_extract((e -> 'verif_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS verif_sum,
    try_cast(regexp_extract((e -> 'register_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS register_sum,
    try_cast(regexp_extract((e -> 'repay_fail_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_fail_sum,
    try_cast(regexp_extract((e -> 'repay_remind_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS repay_remind_sum,
    try_cast(regexp_extract((e -> 'overdue_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_sum,
    try_cast(regexp_extract((e -> 'loan_offer_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS loan_offer_sum,
    try_cast(regexp_extract((e -> 'overdue_repay_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_repay_sum
FROM (SELECT *, [item FOR item IN items IF (item ->> 'slice_name') = 'm1'][-1] AS e FROM lists)
