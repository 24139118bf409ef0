SELECT * EXCLUDE (line_id, landed_at) FROM archived
