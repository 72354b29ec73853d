SELECT * FROM scd1_customers
