SELECT * EXCLUDE (verdicts, passes, broken) FROM customer_verdicts WHERE passes
