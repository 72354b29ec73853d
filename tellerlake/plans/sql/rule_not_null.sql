WITH missing AS (
    SELECT 'customers' AS feed, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'transactions', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_transactions) ON COLUMNS(*))
)
SELECT feed, name AS column_name, value AS row_count
FROM missing
WHERE name NOT IN ('file_id', 'exported_at', 'inserted_at', 'phone_number_length')
