WITH cells AS (
    SELECT 'customers' AS feed, exported_at, column_name, cell
    FROM landing_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (gender, status, preferred_channel, income_range, risk_segment))
    UNION ALL
    SELECT 'transactions', exported_at, column_name, cell
    FROM landing_transactions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (account_type, txn_type, txn_channel))
), dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(exported_at)))::DATE AS exported_in FROM cells
), compared AS (
    SELECT feed, column_name, month_start,
           count(*) FILTER (exported_in = month_start) AS later, count(*) FILTER (exported_in < month_start) AS earlier,
           sum(later) OVER mix AS later_rows, sum(earlier) OVER mix AS earlier_rows
    FROM (SELECT *, unnest([exported_in, (exported_in + INTERVAL 1 MONTH)::DATE]) AS month_start FROM dated)
    GROUP BY feed, column_name, month_start, cell
    WINDOW mix AS (PARTITION BY feed, column_name, month_start)
)
SELECT feed, column_name, month_start, 1 - sum(least(later / later_rows, earlier / earlier_rows)) AS drift,
       count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (later = 0) AS vanished_values
FROM compared
WHERE later_rows > 0 AND earlier_rows > 0
GROUP BY feed, column_name, month_start
