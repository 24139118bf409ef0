SELECT DISTINCT ON (swift_number) *
FROM br_checked
WHERE swift_number <> ''
ORDER BY landed_at DESC, line_id DESC
