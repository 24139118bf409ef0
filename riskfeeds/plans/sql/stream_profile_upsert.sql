SELECT DISTINCT ON (idcard)
    idcard, line_id, report_time, name, phone_number, score_s, score_l,
    count(*) OVER (PARTITION BY idcard) AS lines
FROM profiles_checked
WHERE idcard <> ''
ORDER BY report_time DESC NULLS LAST, landed_at DESC, line_id DESC
