SELECT feed, failed_rules, count(*) AS row_count, count(DISTINCT record_id) AS key_count,
       count(DISTINCT record_id) FILTER (last_valid_at IS NULL) AS missing_key_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM rejected_records
GROUP BY feed, failed_rules
