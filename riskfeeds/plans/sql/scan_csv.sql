SELECT *
FROM (SELECT * EXCLUDE (line_id, landed_at) FROM archived) AS fields(_c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9)
