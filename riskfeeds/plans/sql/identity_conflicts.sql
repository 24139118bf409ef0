WITH people AS (
    SELECT
        doc ->> 'idCard' AS idCard,
        nullif(trim(doc ->> 'realName', ' '), '') AS name,
        nullif(trim(doc ->> 'mobile', ' '), '') AS mobile,
        count(*) OVER (PARTITION BY idCard, name) AS with_name,
        count(*) OVER (PARTITION BY idCard, mobile) AS with_mobile
    FROM response_lines
)
SELECT
    idCard,
    count(*) AS lines,
    count(DISTINCT name) AS names,
    count(DISTINCT mobile) AS mobiles,
    first(name ORDER BY with_name DESC, name) FILTER (name IS NOT NULL) AS usual_name,
    first(mobile ORDER BY with_mobile DESC, mobile) FILTER (mobile IS NOT NULL) AS usual_mobile
FROM people
WHERE idCard <> ''
GROUP BY idCard
HAVING names > 1 OR mobiles > 1
