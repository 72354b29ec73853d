SELECT 'validated_customers' AS table_name, count(*) AS row_count FROM validated_customers
UNION ALL SELECT 'validated_transactions', count(*) FROM validated_transactions
UNION ALL SELECT 'quarantined_customers', count(*) FROM quarantined_customers
UNION ALL SELECT 'quarantined_transactions', count(*) FROM quarantined_transactions
UNION ALL SELECT 'enrich_customers', count(*) FROM enrich_customers
UNION ALL SELECT 'enrich_transactions', count(*) FROM enrich_transactions
UNION ALL SELECT 'scd1_customers', count(*) FROM scd1_customers
UNION ALL SELECT 'scd2_transactions', count(*) FROM scd2_transactions
UNION ALL SELECT 'customer_transactions', count(*) FROM customer_transactions
UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
