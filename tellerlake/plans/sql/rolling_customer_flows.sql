SELECT DISTINCT customer_id, txn_date, count(*) OVER w AS txn_count_30d,
       round(sum(credit) OVER w, 2)::DOUBLE AS credit_30d, round(sum(debit) OVER w, 2)::DOUBLE AS debit_30d
FROM exact_amounts
WHERE known
WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date RANGE INTERVAL 29 DAYS PRECEDING)
