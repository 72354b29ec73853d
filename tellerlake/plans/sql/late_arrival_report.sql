WITH arrivals AS (
    SELECT txn_id, min(__START_AT)::DATE AS arrived_on, count(*) AS versions FROM scd2_transactions GROUP BY txn_id
), lags AS (
    SELECT date_trunc('month', txn_date)::DATE AS txn_month_start, (arrived_on - txn_date)::INT AS days, versions
    FROM scd2_current_rows JOIN arrivals USING (txn_id)
)
SELECT txn_month_start, count(*) AS txn_count, count(*) FILTER (days > 1) AS late_count,
       count(*) FILTER (versions > 1) AS restated_count,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_lag_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag_days,
       max(days) AS max_lag_days
FROM lags
GROUP BY txn_month_start
