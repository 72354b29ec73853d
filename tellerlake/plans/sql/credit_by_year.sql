SELECT customer_id, last_txn_year, total_credit FROM credit_debit_by_year
