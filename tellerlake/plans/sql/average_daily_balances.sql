WITH days AS (
    SELECT account_id, DATE '2025-01-01' + unnest(range(365))::INT AS txn_date
    FROM (SELECT DISTINCT account_id FROM scd2_current_rows)
), closings AS (
    SELECT account_id, txn_date, arg_max(balance, txn_id) AS closing FROM scd2_current_rows GROUP BY ALL
), daily AS (
    SELECT *, (closing::DECIMAL(32, 9) * 1000000000)::HUGEINT AS billionths
    FROM days ASOF JOIN closings USING (account_id, txn_date)
)
SELECT account_id, count(*) AS open_days,
       sign(sum(billionths)) * ((abs(sum(billionths)) + 5000000 * count(*)) // (10000000 * count(*))) / 100
           AS average_balance,
       min(closing) AS lowest_balance, count(*) FILTER (closing < 0) AS overdrawn_days
FROM daily
GROUP BY account_id
