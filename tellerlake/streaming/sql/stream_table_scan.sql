SELECT customer_id, email, phone_number, exported_at FROM clean_customers
