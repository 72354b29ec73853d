-- Current transactions with their money as decimals, and whether their customer is known.
SELECT *, txn_amount::DECIMAL(32, 9) AS amount,
       if(txn_type = 'CREDIT', amount, 0) AS credit, if(txn_type = 'DEBIT', amount, 0) AS debit,
       customer_id IN (SELECT customer_id FROM validated_customers) AS known
FROM scd2_current_rows
