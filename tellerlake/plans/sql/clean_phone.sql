SELECT 'phone_number' AS column_name, phone_number AS raw_value,
       regexp_replace(phone_number, '[^0-9+]', '', 'g') AS cleaned_value, count(*) AS row_count,
       length(cleaned_value)::INT AS phone_number_length
FROM landing_customers
WHERE raw_value <> cleaned_value
GROUP BY ALL
