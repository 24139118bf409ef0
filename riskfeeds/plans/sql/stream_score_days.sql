SELECT
    report_time::DATE AS report_day,
    count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late,
    avg(score_s) FILTER (NOT is_late) AS mean_score_s,
    min(score_s) FILTER (NOT is_late) AS min_score_s,
    max(score_s) FILTER (NOT is_late) AS max_score_s
FROM (SELECT *, landed_at > report_time + INTERVAL 48 HOURS AS is_late FROM profiles_checked)
WHERE report_time IS NOT NULL
GROUP BY ALL
