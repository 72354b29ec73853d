WITH centred AS (
    SELECT txn_id, account_id, txn_type, txn_amount, median(abs(txn_amount)) OVER w AS median_amount
    FROM scd2_current_rows
    WINDOW w AS (PARTITION BY account_id, txn_type)
    QUALIFY count(*) OVER w >= 10
)
SELECT *, median(abs(abs(txn_amount) - median_amount)) OVER (PARTITION BY account_id, txn_type) AS median_deviation,
       (abs(txn_amount) - median_amount) / greatest(median_deviation, 1) AS score
FROM centred
QUALIFY round(score, 6) > 15
