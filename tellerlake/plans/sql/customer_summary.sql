SELECT customer_id, name, gender, city, status, income_range, risk_segment, customer_age, tenure_months, tenure_years,
       count(DISTINCT account_id) AS account_count, count(*) AS txn_count,
       round(sum(credit), 2)::DOUBLE AS total_credit, round(sum(debit), 2)::DOUBLE AS total_debit,
       sign(sum(amount))
           * ((abs(sum(amount) * 1000000000)::HUGEINT + 5000000 * count(*)) // (10000000 * count(*))) / 100
           AS avg_txn_amount,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date, count(DISTINCT txn_channel) AS channels_used
FROM scd1_customers JOIN exact_amounts USING (customer_id)
GROUP BY ALL
