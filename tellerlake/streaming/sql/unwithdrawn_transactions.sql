SELECT * FROM landing_transactions
WHERE exported_at::DATE NOT IN (SELECT batch_date FROM withdrawn_batches WHERE feed = 'transactions')
