SELECT * FROM br_checked WHERE reason IS NULL
