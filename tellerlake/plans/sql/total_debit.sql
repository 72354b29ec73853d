SELECT customer_id, total_debit FROM customer_summary
