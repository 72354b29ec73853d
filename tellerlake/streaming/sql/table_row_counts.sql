SELECT * FROM layer_row_counts
UNION ALL SELECT 'ingest_customers', count(*) FROM landing_customers
UNION ALL SELECT 'ingest_transactions', count(*) FROM landing_transactions
