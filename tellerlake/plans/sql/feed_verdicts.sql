SELECT 'customers' AS feed, customer_id AS record_id, file_id, exported_at, verdicts, passes, broken
FROM customer_verdicts
UNION ALL
SELECT 'transactions', txn_id, file_id, exported_at, verdicts, passes, broken
FROM transaction_verdicts
