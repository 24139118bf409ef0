SELECT DISTINCT ON (idCard) *
FROM tz_valid
WHERE idCard <> ''
ORDER BY landed_at DESC, line_id DESC
