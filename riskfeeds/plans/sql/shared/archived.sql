SELECT
    line_id,
    landed_at,
    fields[1] AS realName,
    fields[2] AS idCard,
    fields[3] AS regfirsttime,
    fields[4] AS loan_offer_sum,
    fields[5] AS verif_count,
    fields[6] AS ave_repay_amount_level,
    fields[7] AS tot_mons_str,
    fields[8] AS oth_orgnum_str,
    fields[9] AS m12_nsloan_orgnum_str,
    fields[10] AS m12_night_allnum_str
FROM (
    SELECT
        *,
        [
            CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS fields
    FROM report_archive
    WHERE regexp_matches(line, '\S')
)
