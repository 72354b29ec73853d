SELECT txn_id, __START_AT AS changed_at, (row_number() OVER w)::INT AS version_no,
       concat_ws(',',
           if(account_id <> lag(account_id) OVER w, 'account_id', NULL),
           if(customer_id <> lag(customer_id) OVER w, 'customer_id', NULL),
           if(account_type <> lag(account_type) OVER w, 'account_type', NULL),
           if(balance <> lag(balance) OVER w, 'balance', NULL),
           if(txn_date <> lag(txn_date) OVER w, 'txn_date', NULL),
           if(txn_type <> lag(txn_type) OVER w, 'txn_type', NULL),
           if(txn_amount <> lag(txn_amount) OVER w, 'txn_amount', NULL),
           if(txn_channel <> lag(txn_channel) OVER w, 'txn_channel', NULL)) AS changed_columns,
       round(txn_amount::DECIMAL(32, 9) - lag(txn_amount::DECIMAL(32, 9)) OVER w, 2)::DOUBLE AS amount_delta,
       said IS NOT DISTINCT FROM lag(said, 2) OVER w AS is_revert
FROM (
    SELECT *, (account_id, customer_id, account_type, balance, txn_date, txn_type, txn_amount, txn_channel) AS said
    FROM scd2_transactions
)
WINDOW w AS (PARTITION BY txn_id ORDER BY __START_AT)
QUALIFY version_no > 1
