SELECT 'customers' AS feed, file_id, exported_at, inserted_at, transformation_date, count(*) AS row_count
FROM enrich_customers GROUP BY ALL
UNION ALL
SELECT 'transactions', file_id, exported_at, inserted_at, transformation_date, count(*)
FROM enrich_transactions GROUP BY ALL
