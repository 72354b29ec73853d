SELECT feed, v.rule AS rule, v.action AS action,
       count(*) FILTER (v.met) AS passed, count(*) FILTER (v.met IS NOT TRUE) AS failed
FROM (SELECT feed, unnest(verdicts) AS v FROM feed_verdicts)
GROUP BY ALL
