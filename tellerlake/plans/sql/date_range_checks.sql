SELECT * FROM (
    SELECT customer_id, dof_out_of_range_date_flag AS dob_out_of_range,
           join_date > DATE '2026-03-27' AS joined_in_future, join_date < dob AS joined_before_birth,
           count(*) FILTER (txn_date < join_date) AS txns_before_join,
           count(*) FILTER (txn_date > DATE '2026-03-27') AS txns_in_future
    FROM scd1_customers LEFT JOIN scd2_current_rows USING (customer_id)
    GROUP BY ALL
)
WHERE dob_out_of_range OR joined_in_future OR joined_before_birth OR txns_before_join + txns_in_future > 0
