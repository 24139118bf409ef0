SELECT line_id, doc ->> 'score_s' AS score_s, doc ->> 'score_l' AS score_l
FROM tz_payload_lines
WHERE doc IS NOT NULL
