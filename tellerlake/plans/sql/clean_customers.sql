SELECT customer_id, upper(name) AS name, dob,
       CASE gender WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE 'UNKNOW' END AS gender,
       upper(city) AS city, join_date,
       CASE WHEN status IS NULL OR trim(status, ' ') = '' THEN 'UNKNOW' ELSE upper(status) END AS status,
       lower(email) AS email, dialled AS phone_number, upper(preferred_channel) AS preferred_channel, occupation,
       upper(income_range) AS income_range, upper(risk_segment) AS risk_segment,
       file_id, make_timestamp(epoch_us(exported_at)) AS exported_at,
       length(dialled)::INT AS phone_number_length, TIMESTAMP '2026-03-27' AS inserted_at
FROM (SELECT *, regexp_replace(phone_number, '[^0-9+]', '', 'g') AS dialled FROM landing_customers)
