SELECT line_id, idCard, tot_mons_str, oth_orgnum_str, m12_nsloan_orgnum_str, m12_night_allnum_str
FROM br_valid
