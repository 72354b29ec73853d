SELECT customer_id, dob, dof_out_of_range_date_flag FROM scd1_customers
