SELECT customer_id, status, last_txn_date, (DATE '2026-03-27' - last_txn_date)::INT AS idle_days,
       coalesce(round(held, 2), 0)::DOUBLE AS held_balance
FROM scd1_customers
LEFT JOIN (SELECT customer_id, max(txn_date) AS last_txn_date FROM scd2_current_rows
           WHERE txn_date <= DATE '2026-03-27' GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(balance::DECIMAL(32, 9)) AS held FROM account_snapshot GROUP BY customer_id)
    USING (customer_id)
WHERE coalesce(idle_days > 365, true)
