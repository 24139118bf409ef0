WITH periods AS (
    SELECT
        line_id,
        idCard,
        stats,
        unnest(['TJXX_3d', 'TJXX_30d', 'TJXX_60d', 'TJXX_90d', 'TJXX_180d', 'TJXX']) AS period,
        unnest(['TJXX_30d', 'TJXX_60d', 'TJXX_90d', 'TJXX_180d', 'TJXX']) AS longer
    FROM ja_checked
),
activities AS (
    SELECT
        line_id, idCard, period, stats -> period AS own, stats -> longer AS wider,
        unnest(['reg', 'app', 'loan', 'rej']) AS activity
    FROM periods
),
cells AS (
    SELECT
        *,
        [
            try_cast(regexp_extract(text, '^[0-9]{1,9}$') AS BIGINT)
            FOR text IN [
                own ->> (activity || 'times'),
                own ->> (activity || 'times_bank'),
                own ->> (activity || 'times_nonbank'),
                own ->> (activity || 'platforms'),
                wider ->> (activity || 'times')
            ]
        ] AS n
    FROM activities
)
SELECT line_id, idCard, period, activity, 'lender_sum' AS check_name, n[1] AS found, n[2] + n[3] AS bound
FROM cells WHERE n[1] <> n[2] + n[3]
UNION ALL
SELECT line_id, idCard, period, activity, 'platforms', n[4], n[1] FROM cells WHERE n[4] > n[1]
UNION ALL
SELECT line_id, idCard, period, activity, 'period_order', n[1], n[5] FROM cells WHERE n[1] > n[5]
