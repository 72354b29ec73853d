SELECT customer_id, last_txn_year, total_debit FROM credit_debit_by_year
