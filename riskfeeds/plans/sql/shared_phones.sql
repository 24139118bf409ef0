SELECT
    phone,
    count(DISTINCT idCard) FILTER (owns) AS owners,
    count(DISTINCT idCard) FILTER (NOT owns) AS named_by,
    count(DISTINCT idCard) AS applicants,
    min(landed_at) AS first_seen
FROM phone_mentions
GROUP BY phone
HAVING applicants > 1
