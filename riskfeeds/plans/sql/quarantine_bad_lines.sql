SELECT * FROM all_reasons WHERE reason IS NOT NULL
