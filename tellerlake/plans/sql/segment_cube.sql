SELECT gender, status, risk_segment, income_range, city, count(*) AS total_customers,
       count(*) FILTER (active) AS active_customers, count(*) FILTER (inactive) AS inactive_customers,
       sum(total_credit::DECIMAL(28, 2))::DOUBLE AS total_credit,
       sum(total_debit::DECIMAL(28, 2))::DOUBLE AS total_debit,
       sum(customer_age) / count(*) AS avg_age
FROM (SELECT *, status IN ('ACTIVE', 'UNKNOW') AS active, status = 'INACTIVE' AS inactive FROM customer_summary)
GROUP BY CUBE (gender, status, risk_segment, income_range, city)
HAVING count(*) > 0
