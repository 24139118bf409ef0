SELECT * FROM response_lines
UNION ALL SELECT * FROM ja_payload_lines
UNION ALL SELECT * FROM tz_payload_lines
UNION ALL SELECT * FROM intent_lines
UNION ALL SELECT * FROM special_lines
