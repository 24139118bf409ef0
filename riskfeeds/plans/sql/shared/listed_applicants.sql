SELECT DISTINCT idCard
FROM br_checked
JOIN special_checks USING (swift_number)
WHERE idCard <> '' AND swift_number <> '' AND flag_specialList_c = '1'
