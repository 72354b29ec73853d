SELECT 'gender' AS column_name, gender AS raw_value,
       CASE gender WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE 'UNKNOW' END AS cleaned_value, count(*) AS row_count
FROM landing_customers
WHERE raw_value IS DISTINCT FROM cleaned_value
GROUP BY ALL
