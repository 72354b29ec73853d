-- Each record's number of rows in its slowly changing table, and its current values as text.
SELECT 'customers' AS feed, customer_id AS record_id, 1 AS stored_rows, c::TEXT AS state FROM scd1_customers c
UNION ALL
SELECT 'transactions', txn_id, count(*),
       max((account_id, customer_id, account_type, balance, txn_date, txn_type, txn_amount, txn_channel)::TEXT)
           FILTER (__END_AT ISNULL)
FROM scd2_transactions
GROUP BY txn_id
