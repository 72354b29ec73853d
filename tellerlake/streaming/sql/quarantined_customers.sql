SELECT * EXCLUDE (verdicts, passes, broken), array_to_string(broken, ',') AS failed_rules
FROM customer_verdicts
WHERE len(broken) > 0
