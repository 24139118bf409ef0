SELECT feed, coalesce(reason, 'cleaned') AS outcome, count(*) AS lines
FROM stream_reasons
GROUP BY ALL
