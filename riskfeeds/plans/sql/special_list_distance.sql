WITH RECURSIVE reached (idCard, hops, nearest_listed) USING KEY (idCard) AS (
    SELECT idCard, 0, idCard FROM listed_applicants
    UNION ALL
    SELECT contact, min(hops) + 1, min(nearest_listed)
    FROM reached
    JOIN contacts USING (idCard)
    WHERE contact NOT IN (SELECT idCard FROM recurring.reached)
    GROUP BY contact
)
SELECT * FROM reached
