SELECT 'status' AS column_name, status AS raw_value,
       if(trim(status, ' ') <> '', upper(status), 'UNKNOW') AS cleaned_value, count(*) AS row_count
FROM landing_customers
WHERE raw_value IS DISTINCT FROM cleaned_value
GROUP BY ALL
