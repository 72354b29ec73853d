SELECT customer_id, txn_count FROM customer_summary
