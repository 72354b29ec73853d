SELECT txn_date, channel_type, count(*) AS txn_count,
       round(sum(credit), 2)::DOUBLE AS total_credit, round(sum(debit), 2)::DOUBLE AS total_debit
FROM exact_amounts
GROUP BY txn_date, channel_type
