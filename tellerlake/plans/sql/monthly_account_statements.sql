WITH months AS (SELECT last_day(make_date(2025, number, 1)) AS month_end FROM range(1, 13) numbers (number))
SELECT account_id, month_end, count(*) FILTER (last_day(txn_date) = month_end) AS txn_count,
       round(sum(if(last_day(txn_date) = month_end, credit, 0)), 2)::DOUBLE AS total_credit,
       round(sum(if(last_day(txn_date) = month_end, debit, 0)), 2)::DOUBLE AS total_debit,
       last(balance ORDER BY txn_date, txn_id) AS closing_balance
FROM exact_amounts JOIN months ON txn_date <= month_end
GROUP BY account_id, month_end
