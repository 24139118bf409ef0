SELECT line_id, idCard, period, unnest(json_transform(stats -> period, '{
    "regtimes": "VARCHAR", "regplatforms": "VARCHAR", "reglasttime": "VARCHAR", "regfirsttime": "VARCHAR",
    "regtimes_bank": "VARCHAR", "regplatforms_bank": "VARCHAR", "reglasttime_bank": "VARCHAR",
    "regfirsttime_bank": "VARCHAR", "regtimes_nonbank": "VARCHAR", "regplatforms_nonbank": "VARCHAR",
    "reglasttime_nonbank": "VARCHAR", "regfirsttime_nonbank": "VARCHAR", "apptimes": "VARCHAR",
    "appplatforms": "VARCHAR", "appmoney": "VARCHAR", "applasttime": "VARCHAR",
    "appfirsttime": "VARCHAR", "apptimes_bank": "VARCHAR", "appplatforms_bank": "VARCHAR",
    "appmoney_bank": "VARCHAR", "applasttime_bank": "VARCHAR", "appfirsttime_bank": "VARCHAR",
    "apptimes_nonbank": "VARCHAR", "appplatforms_nonbank": "VARCHAR", "appmoney_nonbank": "VARCHAR",
    "applasttime_nonbank": "VARCHAR", "appfirsttime_nonbank": "VARCHAR", "loantimes": "VARCHAR",
    "loanplatforms": "VARCHAR", "loanmoney": "VARCHAR", "loanfirsttime": "VARCHAR",
    "loanlasttime": "VARCHAR", "loantimes_bank": "VARCHAR", "loanplatforms_bank": "VARCHAR",
    "loanmoney_bank": "VARCHAR", "loanfirsttime_bank": "VARCHAR", "loanlasttime_bank": "VARCHAR",
    "loantimes_nonbank": "VARCHAR", "loanplatforms_nonbank": "VARCHAR", "loanmoney_nonbank": "VARCHAR",
    "loanfirsttime_nonbank": "VARCHAR", "loanlasttime_nonbank": "VARCHAR", "rejtimes": "VARCHAR",
    "rejplatforms": "VARCHAR", "rejfirsttime": "VARCHAR", "rejlasttime": "VARCHAR",
    "rejtimes_bank": "VARCHAR", "rejplatforms_bank": "VARCHAR", "rejfirsttime_bank": "VARCHAR",
    "rejlasttime_bank": "VARCHAR", "rejtimes_nonbank": "VARCHAR", "rejplatforms_nonbank": "VARCHAR",
    "rejfirsttime_nonbank": "VARCHAR", "rejlasttime_nonbank": "VARCHAR"
}'))
FROM (SELECT *, unnest(['TJXX_3d', 'TJXX_30d', 'TJXX_60d', 'TJXX_90d', 'TJXX_180d', 'TJXX']) AS period FROM ja_checked)
WHERE json_type(stats -> period) = 'OBJECT'
