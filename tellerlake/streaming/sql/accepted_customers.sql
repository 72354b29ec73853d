-- The records of the waiting customer files that meet the fail rule.
SELECT * FROM ingest_customers QUALIFY bool_and(customer_id NOTNULL) OVER (PARTITION BY file_id)
