SELECT *
FROM (
    SELECT feed, doc ->> 'idCard' AS idCard, doc ->> 'mobile' AS phone, true AS owns, landed_at
    FROM response_lines
    UNION ALL
    SELECT feed, doc ->> 'idCard', unnest(doc ->> '$.data.relationPhone_infos[*].phone_number'), false, landed_at
    FROM tz_lines
)
WHERE idCard <> '' AND phone <> ''
