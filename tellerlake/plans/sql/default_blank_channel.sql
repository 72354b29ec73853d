SELECT 'txn_channel' AS column_name, txn_channel AS raw_value,
       if(trim(txn_channel, ' ') <> '', upper(txn_channel), 'UNKNOW') AS cleaned_value, count(*) AS row_count
FROM landing_transactions
WHERE raw_value IS DISTINCT FROM cleaned_value
GROUP BY ALL
