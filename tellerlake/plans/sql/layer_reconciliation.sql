WITH fates AS (
    SELECT if(known, 'in_gold', 'orphaned') AS fate, txn_amount, 1 AS counted FROM exact_amounts
    UNION ALL
    SELECT 'quarantined', txn_amount, 1 FROM quarantined_transactions
    UNION ALL
    SELECT 'superseded', txn_amount, 1
    FROM (SELECT txn_id, txn_amount FROM validated_transactions EXCEPT ALL SELECT txn_id, txn_amount FROM exact_amounts)
    UNION ALL
    SELECT unnest(['in_gold', 'orphaned', 'superseded', 'quarantined']), NULL, NULL
)
SELECT fate, count(counted) AS row_count,
       round(sum(greatest(txn_amount, 0)::DECIMAL(32, 9)), 2)::DOUBLE AS positive_amount,
       round(sum(least(txn_amount, 0)::DECIMAL(32, 9)), 2)::DOUBLE AS negative_amount
FROM fates
GROUP BY fate
