SELECT * FROM scd1_customers JOIN scd2_transactions USING (customer_id) WHERE __END_AT IS NULL
