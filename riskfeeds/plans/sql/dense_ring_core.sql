WITH RECURSIVE peeled (step, idCard, phone, is_weak) AS (
    SELECT 0, idCard, phone, least(count(*) OVER (PARTITION BY idCard), count(*) OVER (PARTITION BY phone)) < 3
    FROM named_phones
    UNION ALL
    SELECT step + 1, idCard, phone, least(count(*) OVER (PARTITION BY idCard), count(*) OVER (PARTITION BY phone)) < 3
    FROM (SELECT *, bool_or(is_weak) OVER () AS any_weak FROM peeled)
    WHERE any_weak AND NOT is_weak
),
core AS (
    SELECT idCard, count(*) AS core_phones
    FROM peeled
    WHERE step = (SELECT max(step) FROM peeled) AND NOT is_weak
    GROUP BY idCard
)
SELECT idCard, count(*) AS phones, core_phones
FROM core
JOIN named_phones USING (idCard)
GROUP BY ALL
