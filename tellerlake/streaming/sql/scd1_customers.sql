SELECT * EXCLUDE (exported_at)
FROM customer_exports
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY customer_id)
