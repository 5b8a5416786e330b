SELECT file_name, line_no, f[1] AS ts_text, f[2] AS from_id, f[4] AS to_id, amount, currency, suspicious_type FROM records
