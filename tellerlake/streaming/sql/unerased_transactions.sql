SELECT *
FROM landing_transactions
ANTI JOIN erased_customers USING (customer_id)
ANTI JOIN (SELECT txn_id FROM scd2_current_rows JOIN erased_customers USING (customer_id)) USING (txn_id)
