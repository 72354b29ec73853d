WITH batches AS (
    SELECT feed, exported_at::DATE AS batch_date, count(*) AS landed_rows,
           min(file_id) AS first_file, max(file_id) AS last_file,
           (batch_date - lag(batch_date) OVER (PARTITION BY feed ORDER BY batch_date))::INT AS days_since_previous
    FROM feed_verdicts
    GROUP BY feed, batch_date
)
SELECT feed, batch_date, landed_rows, days_since_previous,
       (days_since_previous > 1.5 * median(days_since_previous) OVER (PARTITION BY feed)) IS TRUE AS follows_gap,
       EXISTS (
           FROM batches newer
           WHERE newer.feed = b.feed AND newer.batch_date > b.batch_date AND newer.first_file < b.last_file
       ) AS arrived_late
FROM batches b
