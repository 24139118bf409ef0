WITH answers AS (
    SELECT feed, idCard, landed_at, line_id, reason FROM ja_checked
    UNION ALL SELECT feed, idCard, landed_at, line_id, reason FROM tz_checked
    UNION ALL SELECT feed, idCard, landed_at, line_id, reason FROM br_checked
),
expected AS (
    SELECT idCard, unnest(['ja_responses', 'tz_responses', 'br_responses']) AS feed, min(landed_at) AS waiting_since
    FROM answers
    WHERE idCard <> ''
    GROUP BY idCard
)
SELECT
    idCard,
    feed,
    coalesce(last(reason ORDER BY landed_at, line_id), 'no_answer') AS reason,
    count(line_id) AS invalid_lines,
    waiting_since
FROM expected
LEFT JOIN answers USING (idCard, feed)
GROUP BY idCard, feed, waiting_since
HAVING count(line_id) = count(answers.reason)
