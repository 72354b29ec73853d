SELECT customer_id, file_id, gender, status,
       concat_ws(',', if(gender IS NULL, 'valid_gender', NULL), if(status IS NULL, 'valid_status', NULL)) AS warnings
FROM landing_customers
