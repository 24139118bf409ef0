SELECT feed, line_id, reason, line FROM ja_checked
UNION ALL SELECT feed, line_id, reason, line FROM tz_checked
UNION ALL SELECT feed, line_id, reason, line FROM br_checked
UNION ALL SELECT * FROM stream_reasons
