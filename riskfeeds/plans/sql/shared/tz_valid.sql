SELECT * FROM tz_checked WHERE reason IS NULL
