WITH winners AS (
    SELECT *, (account_id, customer_id, account_type, balance, txn_date, txn_type, txn_amount, txn_channel) AS said
    FROM enrich_transactions
    QUALIFY row_number() OVER (PARTITION BY txn_id, exported_at ORDER BY said DESC) = 1
), changes AS (
    SELECT * FROM winners QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY txn_id ORDER BY exported_at)
)
SELECT * EXCLUDE (said, file_id, exported_at, inserted_at, transformation_date), exported_at AS __START_AT,
       lead(exported_at) OVER (PARTITION BY txn_id ORDER BY exported_at) AS __END_AT
FROM changes
