SELECT i.*, t.ts, if(dist_num != 0, 'Chicago', 'NYC') AS city FROM incidents i LEFT JOIN times t ON t.text = i.date_text
