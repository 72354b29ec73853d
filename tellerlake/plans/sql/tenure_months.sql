SELECT customer_id, join_date, tenure_months FROM scd1_customers
