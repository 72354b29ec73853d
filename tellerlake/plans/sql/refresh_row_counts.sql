SELECT feed, exported_at::DATE AS batch_date, count(*) AS landed_rows, count(*) FILTER (passes) AS written_rows,
       count(*) FILTER (NOT passes) AS quarantined_rows,
       count(*) FILTER (list_has_any(broken, ['valid_gender', 'valid_status'])) AS warned_rows,
       count(DISTINCT record_id) FILTER (passes) AS upserted_keys,
       count(DISTINCT record_id) FILTER (passes AND exported_at = first_valid_at) AS new_keys
FROM (
    SELECT *, min(exported_at) FILTER (passes) OVER (PARTITION BY feed, record_id) AS first_valid_at FROM feed_verdicts
)
GROUP BY feed, batch_date
