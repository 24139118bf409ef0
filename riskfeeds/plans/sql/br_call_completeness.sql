WITH calls AS (
    SELECT
        *,
        least(response_at, intent_at, check_at) AS first_at,
        CASE WHEN list_count([response_at, intent_at, check_at]) = 3 THEN
            epoch(greatest(response_at, intent_at, check_at) - first_at) / 60
        END AS wait
    FROM (SELECT swift_number, min(landed_at) AS response_at FROM br_checked GROUP BY ALL)
    FULL JOIN (SELECT swift_number, min(landed_at) AS intent_at FROM intents GROUP BY ALL) USING (swift_number)
    FULL JOIN (SELECT swift_number, min(landed_at) AS check_at FROM special_checks GROUP BY ALL) USING (swift_number)
    WHERE swift_number <> ''
)
SELECT
    first_at::DATE AS day,
    count(*) AS calls,
    count(response_at) AS in_responses,
    count(intent_at) AS in_intents,
    count(check_at) AS in_checks,
    count(wait) AS complete,
    avg(wait) AS mean_wait_minutes,
    max(wait) AS max_wait_minutes
FROM calls
GROUP BY ALL
