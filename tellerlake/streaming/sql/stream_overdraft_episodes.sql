WITH numbered AS (
    SELECT *, lead(txn_date) OVER w AS next_date,
           row_number() OVER w
           - row_number() OVER (PARTITION BY account_id, balance < 0 ORDER BY txn_date, txn_id) AS run
    FROM scd2_current_rows
    WINDOW w AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
)
SELECT account_id, first(txn_id ORDER BY txn_date, txn_id) AS start_txn_id, min(txn_date) AS start_date,
       last(next_date ORDER BY txn_date, txn_id) AS end_date, count(*) AS txn_count, min(balance) AS lowest_balance
FROM numbered
WHERE balance < 0
GROUP BY account_id, run
