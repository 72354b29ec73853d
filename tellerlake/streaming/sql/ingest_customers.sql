SELECT ids[1] AS customer_id, cells[2] AS name, dates[3] AS dob, cells[4] AS gender, cells[5] AS city,
       dates[6] AS join_date, cells[7] AS status, cells[8] AS email, cells[9] AS phone_number,
       cells[10] AS preferred_channel, cells[11] AS occupation, cells[12] AS income_range, cells[13] AS risk_segment,
       file_id, exported_at
FROM csv_lines
WHERE feed = 'customers' AND place > 1
