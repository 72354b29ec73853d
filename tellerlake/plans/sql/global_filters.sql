SELECT selection_id, count(customer_id) AS total_customers,
       count(*) FILTER (c.status IN ('ACTIVE', 'UNKNOW')) AS active_customers,
       count(*) FILTER (c.status = 'INACTIVE') AS inactive_customers,
       sum(total_credit::DECIMAL(28, 2))::DOUBLE AS total_credit,
       sum(total_debit::DECIMAL(28, 2))::DOUBLE AS total_debit,
       sum(customer_age) / count(*) AS avg_age
FROM dashboard_selections LEFT JOIN selected_customers c USING (selection_id)
GROUP BY selection_id
