WITH RECURSIVE ties AS (
    SELECT DISTINCT a.idCard, b.idCard AS other FROM phone_mentions AS a JOIN phone_mentions AS b USING (phone)
),
rings (idCard, ring_id) USING KEY (idCard) AS (
    SELECT DISTINCT doc ->> 'idCard', doc ->> 'idCard' FROM response_lines WHERE (doc ->> 'idCard') <> ''
    UNION ALL
    SELECT ties.other, min(changed.ring_id)
    FROM rings AS changed
    JOIN ties ON ties.idCard = changed.idCard
    JOIN recurring.rings AS known ON known.idCard = ties.other AND changed.ring_id < known.ring_id
    GROUP BY ties.other
),
totals AS (
    SELECT ring_id, count(DISTINCT idCard) AS ring_size, count(DISTINCT phone) AS ring_phones
    FROM rings
    LEFT JOIN phone_mentions USING (idCard)
    GROUP BY ring_id
)
SELECT idCard, ring_id, ring_size, ring_phones
FROM rings
JOIN totals USING (ring_id)
