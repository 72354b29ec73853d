SELECT ids[1] AS account_id, ids[2] AS customer_id, cells[3] AS account_type, amounts[4] AS balance, ids[5] AS txn_id,
       dates[6] AS txn_date, cells[7] AS txn_type, amounts[8] AS txn_amount, cells[9] AS txn_channel,
       file_id, exported_at
FROM csv_lines
WHERE feed = 'transactions' AND place > 1
