WITH measures AS (
    SELECT 'ja' AS provider, idCard,
        try_cast(regexp_extract(stats ->> '$.TJXX_90d.apptimes', '^[0-9]{1,9}$') AS INTEGER) AS applications
    FROM ja_latest_record
    UNION ALL
    SELECT 'tz', idCard, applications
    FROM tz_latest_record
    UNION ALL
    SELECT 'br', idCard,
        try_cast(regexp_extract(reduce([tree, 'm3', 'id', 'nbank', 'allnum'], lambda v, k: try(v ->> k)),
            '^[0-9]{1,9}$') AS INTEGER)
    FROM br_latest_record
),
pairs (provider_a, provider_b) AS (VALUES ('ja', 'tz'), ('ja', 'br'), ('tz', 'br')),
ranked AS (
    SELECT
        provider_a,
        provider_b,
        one.applications AS a,
        two.applications AS b,
        rank() OVER (PARTITION BY provider_a, provider_b ORDER BY a)
            + (count(*) OVER (PARTITION BY provider_a, provider_b, a) - 1) / 2 AS rank_a,
        rank() OVER (PARTITION BY provider_a, provider_b ORDER BY b)
            + (count(*) OVER (PARTITION BY provider_a, provider_b, b) - 1) / 2 AS rank_b
    FROM pairs
    JOIN measures AS one ON one.provider = provider_a
    JOIN measures AS two ON two.provider = provider_b AND two.idCard = one.idCard
    WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT
    provider_a,
    provider_b,
    count(a) AS applicants,
    count(*) FILTER (a = b) AS equal_values,
    avg(abs(a::BIGINT - b)) AS mean_abs_difference,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS rank_correlation
FROM pairs
LEFT JOIN ranked USING (provider_a, provider_b)
GROUP BY ALL
