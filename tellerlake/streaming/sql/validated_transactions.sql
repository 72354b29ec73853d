SELECT * EXCLUDE (verdicts, passes, broken) FROM transaction_verdicts WHERE passes
