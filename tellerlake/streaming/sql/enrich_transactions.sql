SELECT *,
       if(txn_channel IN ('ATM', 'BRANCH'), 'PHYSICAL', 'DIGITAL') AS channel_type,
       year(txn_date)::INT AS txn_year, month(txn_date)::INT AS txn_month, day(txn_date)::INT AS txn_day,
       if(txn_type = 'DEBIT', 'OUT', 'IN') AS txn_direction,
       TIMESTAMP '2026-03-27' AS transformation_date
FROM validated_transactions
