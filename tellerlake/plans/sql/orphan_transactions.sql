SELECT txn_id, account_id, customer_id, txn_date, txn_amount,
       if(customer_id IN (SELECT customer_id FROM landing_customers), 'customer_quarantined', 'customer_unknown')
           AS reason
FROM scd2_current_rows ANTI JOIN scd1_customers USING (customer_id)
