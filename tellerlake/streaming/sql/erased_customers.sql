SELECT customer_id FROM dormant_customers WHERE status = 'INACTIVE'
