SELECT account_id, customer_id, account_type, balance, txn_id AS last_txn_id, txn_date AS last_txn_date,
       count(*) OVER account AS txn_count, count(DISTINCT customer_id) OVER account AS holder_count
FROM scd2_current_rows
WHERE txn_date <= DATE '2026-03-27'
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY txn_date DESC, txn_id DESC) = 1
