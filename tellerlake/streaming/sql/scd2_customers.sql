SELECT customer_id, city, status, income_range, risk_segment, exported_at AS __START_AT,
       lead(exported_at) OVER (PARTITION BY customer_id ORDER BY exported_at) AS __END_AT
FROM (
    SELECT * FROM customer_exports
    QUALIFY (city, status, income_range, risk_segment) IS DISTINCT FROM
        lag((city, status, income_range, risk_segment)) OVER (PARTITION BY customer_id ORDER BY exported_at)
)
