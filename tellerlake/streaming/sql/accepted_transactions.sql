-- The records of the waiting transaction files that meet the fail rule.
SELECT * FROM ingest_transactions QUALIFY bool_and(account_id NOTNULL) OVER (PARTITION BY file_id)
