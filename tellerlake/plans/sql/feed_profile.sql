WITH cells AS (
    SELECT 'customers' AS feed, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_id, exported_at))::VARCHAR FROM landing_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT COLUMNS(* EXCLUDE (file_id, exported_at))::VARCHAR FROM landing_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
       count(DISTINCT if(cell = '-0.0' AND column_name IN ('balance', 'txn_amount'), '0.0', cell)) AS distinct_count
FROM cells
GROUP BY feed, column_name
