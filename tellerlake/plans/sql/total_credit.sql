SELECT customer_id, total_credit FROM customer_summary
