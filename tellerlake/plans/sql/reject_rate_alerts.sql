WITH blamed AS (
    SELECT feed, batch_date, rule AS top_rule
    FROM (SELECT feed, exported_at::DATE AS batch_date, unnest(broken) AS rule FROM feed_verdicts)
    GROUP BY feed, batch_date, rule
    QUALIFY row_number() OVER (PARTITION BY feed, batch_date ORDER BY count(*) DESC, rule) = 1
), rated AS (
    SELECT feed, batch_date, landed_rows, quarantined_rows, quarantined_rows / landed_rows AS reject_rate,
           (SELECT sum(e.quarantined_rows) / sum(e.landed_rows) FROM refresh_row_counts e
            WHERE e.feed = b.feed AND b.batch_date - e.batch_date BETWEEN 1 AND 28) AS baseline_rate
    FROM refresh_row_counts b
)
SELECT rated.*, (reject_rate > 2 * baseline_rate) IS TRUE AS alert, top_rule
FROM rated LEFT JOIN blamed USING (feed, batch_date)
