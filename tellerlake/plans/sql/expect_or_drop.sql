SELECT feed, file_id, count(*) FILTER (NOT dropped) AS kept_rows, count(*) FILTER (dropped) AS dropped_rows
FROM (SELECT *, len([v FOR v IN verdicts IF v.action = 'drop' AND v.met IS NOT TRUE]) > 0 AS dropped FROM feed_verdicts)
GROUP BY ALL
