SELECT customer_id, channels_used FROM customer_summary
