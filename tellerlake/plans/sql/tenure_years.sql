SELECT customer_id, join_date, tenure_years FROM scd1_customers
