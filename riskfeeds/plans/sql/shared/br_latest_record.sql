SELECT DISTINCT ON (idCard) *
FROM br_checked
WHERE idCard <> ''
ORDER BY landed_at DESC, line_id DESC
