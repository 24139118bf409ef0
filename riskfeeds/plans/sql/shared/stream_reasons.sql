SELECT feed, line_id, reason, line FROM carriers_checked
UNION ALL SELECT feed, line_id, reason, line FROM profiles_checked
UNION ALL SELECT feed, line_id, CASE WHEN doc IS NULL THEN 'malformed' END, line FROM intent_lines
UNION ALL SELECT feed, line_id, CASE WHEN doc IS NULL THEN 'malformed' END, line FROM special_lines
