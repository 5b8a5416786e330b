SELECT * FROM records WHERE sender IS NOT NULL AND receiver IS NOT NULL
