SELECT
    ave_repay_amount_level,
    count(*) AS pairs,
    count(DISTINCT idCard) AS id_cards,
    count(DISTINCT idCard) FILTER (has_nights) AS id_cards_with_nights
FROM ja_valid
JOIN tz_valid USING (idCard)
LEFT JOIN (
    SELECT DISTINCT idCard, true AS has_nights
    FROM br_valid
    WHERE try_cast(regexp_extract(m12_night_allnum_str, '^[0-9]{1,9}$') AS INTEGER) > 0
) USING (idCard)
GROUP BY ALL
