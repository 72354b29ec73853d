SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at) FROM landing_customers
UNION ALL
SELECT * FROM accepted_customers
