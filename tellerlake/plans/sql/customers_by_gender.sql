SELECT gender, count(DISTINCT customer_id) AS customer_count FROM customer_summary GROUP BY gender
