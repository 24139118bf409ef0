SELECT DISTINCT ON (idCard) *
FROM ja_checked
WHERE idCard <> ''
ORDER BY landed_at DESC, line_id DESC
