WITH members AS (
    SELECT customer_id, date_trunc('quarter', join_date)::DATE AS cohort_start,
           count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM scd1_customers
)
SELECT cohort_start, (date_diff('month', cohort_start, txn_date) // 3)::INT AS quarters_since_join, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS txn_count,
       count(DISTINCT customer_id) / cohort_size AS active_share
FROM members JOIN scd2_current_rows USING (customer_id)
WHERE txn_date BETWEEN cohort_start AND DATE '2026-03-27'
GROUP BY cohort_start, quarters_since_join, cohort_size
