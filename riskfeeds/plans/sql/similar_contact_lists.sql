WITH sized AS (SELECT *, count(*) OVER (PARTITION BY idCard) AS phones FROM named_phones)
SELECT
    a.idCard AS id_a,
    b.idCard AS id_b,
    count(*) AS shared_phones,
    count(*) / (a.phones + b.phones - count(*)) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.phone = b.phone AND a.idCard < b.idCard
GROUP BY a.idCard, b.idCard, a.phones, b.phones
HAVING shared_phones >= 3 AND jaccard >= 0.5
