SELECT line_id, realName, idCard, regfirsttime
FROM ja_valid
