WITH periods AS (
    SELECT grain, date_trunc(grain, txn_date)::DATE AS period_start, shown_as AS channel_type, count(*) AS txn_count,
           count(DISTINCT customer_id) AS customer_count, round(sum(credit), 2)::DOUBLE AS total_credit,
           round(sum(debit), 2)::DOUBLE AS total_debit, round(sum(amount), 2)::DOUBLE AS net_flow
    FROM (SELECT *, unnest(['month', 'year']) AS grain
          FROM (SELECT *, unnest([channel_type, 'ALL']) AS shown_as FROM exact_amounts WHERE known))
    GROUP BY ALL
)
SELECT p.*, earlier.net_flow AS prior_year_net_flow
FROM periods p
LEFT JOIN periods earlier
  ON p.grain = earlier.grain AND p.channel_type = earlier.channel_type
 AND p.period_start = earlier.period_start + INTERVAL 1 YEAR
