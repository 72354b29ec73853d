SELECT feed, record_id, if(last_valid_at IS NULL, 'missing', 'stale') AS state, count(*) AS unresolved_rows,
       min(exported_at) AS first_rejected_at, last_valid_at
FROM rejected_records
WHERE record_id IS NOT NULL AND coalesce(last_valid_at < exported_at, true)
GROUP BY ALL
