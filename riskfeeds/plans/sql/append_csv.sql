SELECT realName, idCard, regfirsttime FROM ja_valid
