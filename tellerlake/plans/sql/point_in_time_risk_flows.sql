SELECT date_trunc('month', txn_date)::DATE AS txn_month_start, coalesce(v.risk_segment, 'NONE') AS risk_segment,
       count(*) AS txn_count, count(DISTINCT t.customer_id) AS customer_count,
       round(sum(credit), 2)::DOUBLE AS total_credit, round(sum(debit), 2)::DOUBLE AS total_debit
FROM exact_amounts t
ASOF LEFT JOIN scd2_customers v ON t.customer_id = v.customer_id AND (txn_date + 1)::TIMESTAMP > v.__START_AT
GROUP BY ALL
