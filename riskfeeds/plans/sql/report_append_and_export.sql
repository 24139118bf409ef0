SELECT * EXCLUDE (line_id, landed_at)
FROM archived
UNION ALL
SELECT trim(COLUMNS(* EXCLUDE (ja_line_id, tz_line_id, br_line_id, ja_at, tz_at, br_at)), ' ')
FROM triples
