SELECT * FROM landing_customers ANTI JOIN erased_customers USING (customer_id)
