SELECT * EXCLUDE (ja_at, tz_at, br_at)
FROM triples
WHERE tz_at BETWEEN ja_at - INTERVAL 24 HOURS AND ja_at + INTERVAL 24 HOURS
    AND br_at BETWEEN ja_at - INTERVAL 24 HOURS AND ja_at + INTERVAL 24 HOURS
