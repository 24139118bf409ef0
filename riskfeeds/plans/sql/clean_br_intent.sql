SELECT * EXCLUDE (feed, line_id, landed_at, swift_number) FROM intents
