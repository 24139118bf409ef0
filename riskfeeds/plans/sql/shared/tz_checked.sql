WITH sliced AS (
    SELECT
        *,
        doc -> '$.data.mb_infos[0].credit_info' AS credit,
        [e FOR e IN json_extract(credit, '$.eveSums[*]') IF (e ->> 'slice_name') = 'm1'] AS events_m1,
        [e FOR e IN json_extract(credit, '$.eveSums[*]') IF (e ->> 'slice_name') = 'm3'] AS events_m3,
        [e FOR e IN json_extract(credit, '$.eveSums[*]') IF (e ->> 'slice_name') = 'm12'] AS events_m12,
        [e FOR e IN json_extract(credit, '$.platform_Infos[*]') IF (e ->> 'slice_name') = 'm6'] AS platforms_m6,
        [e FOR e IN json_extract(credit, '$.refInfos[*]') IF (e ->> 'slice_name') = 'm1'] AS levels_m1
    FROM tz_lines
),
counted AS (
    SELECT
        *,
        [try_cast(regexp_extract((e -> 'loan_offer_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
            FOR e IN events_m1] AS loans,
        [try_cast(regexp_extract((e -> 'verif_count')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
            FOR e IN platforms_m6] AS checks
    FROM sliced
)
SELECT
    feed, line_id, landed_at, line, doc,
    doc ->> 'idCard' AS idCard,
    coalesce(loans[-1]::VARCHAR, '') AS loan_offer_sum,
    coalesce(checks[-1]::VARCHAR, '') AS verif_count,
    CASE WHEN len(levels_m1) > 0 THEN levels_m1[-1] ->> 'ave_repay_amount_level' ELSE '' END AS ave_repay_amount_level,
    try_cast(regexp_extract((doc -> '$.data.score_s')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_s,
    try_cast(regexp_extract((doc -> '$.data.score_l')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS score_l,
    try_cast(regexp_extract((events_m3[-1] -> 'apply_request_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS applications,
    try_cast(regexp_extract((events_m12[-1] -> 'overdue_sum')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS overdue_sum,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(credit) IS DISTINCT FROM 'OBJECT' THEN 'no_credit_info'
        WHEN list_count(loans || checks) < len(loans || checks) THEN 'bad_slice'
    END AS reason
FROM counted
