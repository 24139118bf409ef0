SELECT * EXCLUDE (feed, line_id, landed_at) FROM special_checks
