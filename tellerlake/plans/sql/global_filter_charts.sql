SELECT selection_id, chart, label, count(*) AS customer_count,
       sum(total_credit::DECIMAL(28, 2))::DOUBLE AS total_credit,
       sum(total_debit::DECIMAL(28, 2))::DOUBLE AS total_debit
FROM (
    UNPIVOT (SELECT *, year(last_txn_date)::VARCHAR AS last_txn_year FROM selected_customers)
    ON gender, risk_segment, last_txn_year INTO NAME chart VALUE label
)
GROUP BY selection_id, chart, label
