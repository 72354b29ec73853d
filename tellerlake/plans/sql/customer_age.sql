SELECT customer_id, dob, customer_age FROM scd1_customers
