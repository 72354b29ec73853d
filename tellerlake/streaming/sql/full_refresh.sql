WITH landing_customers AS (FROM accepted_customers), landing_transactions AS (FROM accepted_transactions)
SELECT * FROM (${customer_summary})
