SELECT DISTINCT ON (report_no)
    report_no,
    try_strptime(regexp_extract(stamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')::DATE
        AS report_day,
    idCard, score_s, score_l, line_id, landed_at
FROM (
    SELECT *, doc ->> '$.data.report_info.report_no' AS report_no, doc ->> '$.data.report_info.time' AS stamp
    FROM tz_checked
)
WHERE report_no <> ''
ORDER BY landed_at DESC, line_id DESC
