SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY turnover) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (DATE '2026-03-27' - max(txn_date))::INT AS recency_days, count(*) AS txn_count,
           round(sum(abs(amount)), 2)::DOUBLE AS turnover
    FROM exact_amounts
    WHERE known AND txn_date <= DATE '2026-03-27'
    GROUP BY customer_id
)
