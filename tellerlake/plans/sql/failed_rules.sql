SELECT feed, rule, count(*) AS row_count, count(*) FILTER (len(broken) = 1) AS sole_cause_count
FROM (SELECT feed, broken, unnest(broken) AS rule FROM feed_verdicts)
GROUP BY ALL
