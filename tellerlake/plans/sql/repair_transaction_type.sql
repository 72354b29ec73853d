SELECT 'txn_type' AS column_name, txn_type AS raw_value,
       CASE upper(txn_type) WHEN 'DEBITT' THEN 'DEBIT' WHEN 'CREDIIT' THEN 'CREDIT' ELSE upper(txn_type) END
           AS cleaned_value,
       count(*) AS row_count
FROM landing_transactions
WHERE raw_value <> cleaned_value
GROUP BY ALL
