SELECT * FROM ja_checked WHERE reason IS NULL
