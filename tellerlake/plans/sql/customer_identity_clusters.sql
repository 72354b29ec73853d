WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT DISTINCT customer_id, unnest([email, phone_number]) AS contact FROM validated_customers)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM validated_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN contacts a ON a.customer_id = r.other_id JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
