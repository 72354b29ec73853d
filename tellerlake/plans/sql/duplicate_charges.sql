SELECT account_id, txn_date, txn_amount, txn_channel, min(txn_id) AS first_txn_id, count(*) AS charge_count,
       round(sum(amount) - min(amount), 2)::DOUBLE AS excess_amount
FROM exact_amounts
WHERE txn_type = 'DEBIT'
GROUP BY ALL
HAVING count(*) > 1
