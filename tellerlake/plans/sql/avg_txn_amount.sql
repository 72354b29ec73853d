SELECT customer_id, avg_txn_amount FROM customer_summary
