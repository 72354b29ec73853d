SELECT customer_id, make_date(year(last_txn_date), 1, 1) AS last_txn_year, total_credit, total_debit,
       (sum(total_credit::DECIMAL(28, 2)) OVER w)::DOUBLE AS year_credit,
       (sum(total_debit::DECIMAL(28, 2)) OVER w)::DOUBLE AS year_debit
FROM customer_summary
WINDOW w AS (PARTITION BY year(last_txn_date))
