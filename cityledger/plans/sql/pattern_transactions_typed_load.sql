SELECT f[1] AS ts_text, f[2] AS from_id, f[3] AS from_account, f[4] AS to_id, f[5] AS to_account, amount, currency,
       converted_amount, f[9] AS converted_currency, f[10] AS transaction_type, f[11] AS flag, suspicious_type
FROM records
