SELECT DISTINCT txn_id, customer_id, txn_amount, risk_segment, status
FROM validated_transactions JOIN scd1_customers USING (customer_id)
WHERE txn_type = 'DEBIT' AND txn_amount <= -500 AND (risk_segment = 'HIGH' OR status = 'INACTIVE')
