SELECT customer_id, first_txn_date, last_txn_date FROM customer_summary
