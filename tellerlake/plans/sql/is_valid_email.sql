SELECT customer_id, file_id, email,
       regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$') IS TRUE AS is_valid,
       regexp_matches(lower(email), '^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(.[a-zA-Z0-9-]+)*.[a-zA-Z]{2,}$', 's')
           IS TRUE AS passes_rule
FROM landing_customers
