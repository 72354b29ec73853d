SELECT * FROM landing_customers
WHERE exported_at::DATE NOT IN (SELECT batch_date FROM withdrawn_batches WHERE feed = 'customers')
