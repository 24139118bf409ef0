SELECT * FROM ja_lines
UNION ALL SELECT * FROM tz_lines
UNION ALL SELECT * FROM br_lines
