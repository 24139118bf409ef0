WITH keys AS (
    SELECT feed, unnest(['exact', 'normalised']) AS matching, unnest([idCard, upper(trim(idCard, ' '))]) AS key
    FROM (
        SELECT feed, idCard FROM ja_valid
        UNION SELECT feed, idCard FROM tz_valid
        UNION SELECT feed, idCard FROM br_valid
    )
)
SELECT matching, in_ja, in_tz, in_br, count(*) AS applicants
FROM (
    SELECT
        matching,
        bool_or(feed = 'ja_responses') AS in_ja,
        bool_or(feed = 'tz_responses') AS in_tz,
        bool_or(feed = 'br_responses') AS in_br
    FROM keys
    WHERE key <> ''
    GROUP BY matching, key
)
GROUP BY ALL
