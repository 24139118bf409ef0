SELECT * FROM nested_intents
