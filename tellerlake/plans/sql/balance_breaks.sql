SELECT txn_id, account_id, txn_date, previous_txn_id, balance, round(expected, 2)::DOUBLE AS expected_balance,
       round(balance::DECIMAL(32, 9) - round(expected, 2), 2)::DOUBLE AS gap
FROM (
    SELECT *, lag(txn_id) OVER w AS previous_txn_id,
           lag(balance::DECIMAL(32, 9)) OVER w + txn_amount::DECIMAL(32, 9) AS expected
    FROM scd2_current_rows
    WINDOW w AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
)
WHERE gap <> 0
