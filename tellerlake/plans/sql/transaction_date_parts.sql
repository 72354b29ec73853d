SELECT txn_id, txn_date, txn_year, txn_month, txn_day FROM scd2_current_rows
