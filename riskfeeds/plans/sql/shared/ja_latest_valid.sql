SELECT DISTINCT ON (idCard) *
FROM ja_valid
WHERE idCard <> ''
ORDER BY landed_at DESC, line_id DESC
