SELECT txn_id, customer_id, first_seen_at, released_at, (released_at::DATE - first_seen_at::DATE)::INT AS wait_days
FROM (SELECT txn_id, customer_id, min(exported_at) AS first_seen_at FROM validated_transactions GROUP BY ALL)
LEFT JOIN (SELECT customer_id, min(exported_at) AS released_at FROM validated_customers GROUP BY ALL)
    USING (customer_id)
WHERE coalesce(released_at > first_seen_at, true)
