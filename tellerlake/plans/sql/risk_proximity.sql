WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, account_id, risk_segment FROM customer_transactions
), reached (customer_id, risk_segment, hops, source_customer_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, risk_segment, 0, customer_id FROM holders WHERE risk_segment = 'HIGH'
    UNION ALL
    SELECT b.customer_id, b.risk_segment, min(r.hops) + 1, min(r.source_customer_id)
    FROM reached r JOIN holders a ON a.customer_id = r.customer_id JOIN holders b ON b.account_id = a.account_id
    WHERE b.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY b.customer_id, b.risk_segment
)
SELECT * FROM reached
