SELECT
    idCard,
    count(DISTINCT nullif(b.swift_number, '')) AS calls,
    count(DISTINCT s.swift_number) FILTER (flag_specialList_c IN ('0', '1')) AS checked_calls,
    count(DISTINCT s.swift_number) FILTER (flag_specialList_c = '1') AS hit_calls,
    min(s.landed_at) FILTER (flag_specialList_c = '1') AS first_hit_at,
    CASE WHEN hit_calls > 0 THEN 'listed' WHEN checked_calls > 0 THEN 'clear' ELSE 'unchecked' END AS status
FROM br_checked AS b
LEFT JOIN special_checks AS s ON s.swift_number = nullif(b.swift_number, '')
WHERE idCard <> ''
GROUP BY idCard
