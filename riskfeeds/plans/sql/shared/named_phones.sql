SELECT DISTINCT idCard, phone FROM phone_mentions WHERE NOT owns
