SELECT DISTINCT ON (idCard) *
FROM archived
WHERE idCard <> ''
ORDER BY landed_at DESC, line_id DESC
