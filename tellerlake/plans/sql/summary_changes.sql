WITH earlier AS (SELECT * EXCLUDE (moment) FROM past_summaries WHERE moment = 'last published')
SELECT customer_id,
       CASE WHEN o.txn_count IS NULL THEN 'insert' WHEN n.txn_count IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       coalesce(n.txn_count, 0) - coalesce(o.txn_count, 0) AS txn_count_delta,
       round(coalesce(n.total_credit, 0) - coalesce(o.total_credit, 0), 2) AS credit_delta,
       round(coalesce(n.total_debit, 0) - coalesce(o.total_debit, 0), 2) AS debit_delta
FROM (FROM earlier EXCEPT FROM customer_summary) o
FULL JOIN (FROM customer_summary EXCEPT FROM earlier) n USING (customer_id)
