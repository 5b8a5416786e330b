SELECT f[1] AS ts_text, f[2] AS from_id, f[3] AS from_account, f[4] AS to_id, f[5] AS to_account, f[6] AS amount,
       f[7] AS currency, f[8] AS converted_amount, f[9] AS converted_currency, f[10] AS transaction_type,
       f[11] AS flag, attempt_type
FROM block_lines
WHERE NOT opens AND NOT closes AND line_text != '' AND attempt_type != ''
