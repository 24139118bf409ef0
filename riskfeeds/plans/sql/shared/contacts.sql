SELECT DISTINCT a.idCard, b.idCard AS contact
FROM phone_mentions AS a
JOIN phone_mentions AS b ON a.phone = b.phone AND a.owns <> b.owns AND a.idCard <> b.idCard
WHERE a.feed = 'tz_responses' AND b.feed = 'tz_responses'
