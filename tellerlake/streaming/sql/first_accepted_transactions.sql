SELECT * FROM accepted_transactions WHERE exported_at < TIMESTAMP '2026-03-15'
