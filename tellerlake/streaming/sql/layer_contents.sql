-- The size of each table after landing, and every row of the two slowly changing ones, with its key, as text.
SELECT table_name, row_count, NULL::TEXT AS key, NULL::TEXT AS content FROM layer_row_counts
UNION ALL SELECT 'scd1_customers', NULL, customer_id::TEXT, c::TEXT FROM scd1_customers c
UNION ALL
SELECT 'scd2_transactions', NULL, (txn_id, epoch_us(__START_AT))::TEXT,
       (account_id, customer_id, account_type, balance, txn_date, txn_type, txn_amount, txn_channel,
        epoch_us(__END_AT))::TEXT
FROM scd2_transactions
