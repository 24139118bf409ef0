WITH scored AS (
    SELECT score, strftime(landed_at, '%Y-%m') AS month, value, floor(value / 50) AS band
    FROM (SELECT landed_at, score_s, score_l FROM tz_checked) UNPIVOT (value FOR score IN (score_s, score_l))
),
months AS (SELECT score, month, count(*) AS lines, avg(value) AS mean_score FROM scored GROUP BY ALL),
bands AS (SELECT DISTINCT score, band FROM scored),
cells AS (SELECT score, month, band, count(*) AS in_band FROM scored GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(in_band, 0) + 0.5) / (lines + 0.5 * count(*) OVER (PARTITION BY score, month)) AS share
    FROM months
    JOIN bands USING (score)
    LEFT JOIN cells USING (score, month, band)
)
SELECT score, month, lines, mean_score, sum((share - baseline) * ln(share / baseline)) AS psi
FROM (SELECT *, first(share) OVER (PARTITION BY score, band ORDER BY month) AS baseline FROM shares)
GROUP BY ALL
