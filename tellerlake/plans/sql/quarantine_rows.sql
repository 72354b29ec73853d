SELECT feed, file_id, record_id, array_to_string(broken, ',') AS failed_rules FROM feed_verdicts WHERE len(broken) > 0
