WITH stated AS (
    SELECT feed, line_id, file_name, landed_at, nullif(doc ->> 'swift_number', '') AS swift,
        CASE
            WHEN feed = 'tz_payloads' THEN doc ->> '$.basic_info.idcard'
            WHEN feed NOT LIKE '%_flat' THEN doc ->> 'idCard'
        END AS number
    FROM (SELECT * FROM all_lines UNION ALL SELECT * FROM manual_lines)
    UNION ALL
    SELECT 'report_archive', line_id, file_name, landed_at, NULL, idCard
    FROM report_archive LEFT JOIN archived USING (line_id, landed_at)
),
judged AS (
    SELECT *, CASE WHEN person <> '' THEN bool_and(is_old) OVER (PARTITION BY person) END AS person_expired
    FROM (
        SELECT *, landed_at < TIMESTAMP '2024-02-01' AS is_old,
            translate(trim(number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS person
        FROM stated
    )
),
owned AS (
    SELECT judged.*, if(feed LIKE '%_flat', call_expired, person_expired) AS is_expired
    FROM judged
    LEFT JOIN (
        SELECT swift, bool_and(person_expired) AS call_expired FROM judged WHERE feed = 'br_responses' GROUP BY swift
    ) USING (swift)
)
SELECT feed, line_id, file_name, if(is_expired, 'expired', 'unattributed') AS reason
FROM owned
WHERE coalesce(is_expired, is_old)
