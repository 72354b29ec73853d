SELECT customer_id, account_count FROM customer_summary
