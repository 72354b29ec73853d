-- Quarantined rows of both feeds, with the last valid export of their record.
SELECT *, array_to_string(broken, ',') AS failed_rules,
       max(exported_at) FILTER (passes) OVER (PARTITION BY feed, record_id) AS last_valid_at
FROM feed_verdicts
QUALIFY len(broken) > 0
