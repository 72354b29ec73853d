SELECT window_start, v.rule AS rule, count(*) AS row_count, count(*) FILTER (v.met IS NOT TRUE) AS failed,
       failed / row_count AS failure_rate
FROM (
    SELECT window_start, unnest(verdicts) AS v
    FROM (SELECT exported_at::DATE - unnest(range(7))::INT AS window_start, verdicts FROM transaction_verdicts)
)
GROUP BY window_start, v.rule
HAVING failed > 0
