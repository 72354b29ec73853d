SELECT customer_id, join_date, tenure_days FROM scd1_customers
