-- The customer summary as it was known at two instants, with ages and tenures on 27 March of a year.
WITH moments (moment, instant, as_of_year) AS (
    VALUES ('year ago', TIMESTAMP '2025-03-27', 2025), ('last published', TIMESTAMP '2026-01-31 23:59:59.999999', 2026)
), known_customers AS (
    SELECT moment, customer_id, name, gender, city, status, income_range, risk_segment,
           12 * (as_of_year - year(dob)) + (3 - month(dob)) + (27 - day(dob)) / 31 AS lived,
           12 * (as_of_year - year(join_date)) + (3 - month(join_date)) + (27 - day(join_date)) / 31 AS stayed
    FROM customer_exports JOIN moments ON exported_at <= instant
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY moment, customer_id)
), known_transactions AS (
    SELECT *, txn_amount::DECIMAL(32, 9) AS amount
    FROM scd2_transactions JOIN moments ON __START_AT <= instant AND coalesce(__END_AT > instant, true)
)
SELECT moment, customer_id, name, gender, city, status, income_range, risk_segment,
       floor(lived / 12)::BIGINT AS customer_age,
       round(stayed)::BIGINT::DOUBLE AS tenure_months, round(stayed / 12)::BIGINT::DOUBLE AS tenure_years,
       count(DISTINCT account_id) AS account_count, count(*) AS txn_count,
       round(sum(if(txn_type = 'CREDIT', amount, 0)), 2)::DOUBLE AS total_credit,
       round(sum(if(txn_type = 'DEBIT', amount, 0)), 2)::DOUBLE AS total_debit,
       sign(sum(amount))
           * ((abs(sum(amount) * 1000000000)::HUGEINT + 5000000 * count(*)) // (10000000 * count(*))) / 100
           AS avg_txn_amount,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date, count(DISTINCT txn_channel) AS channels_used
FROM known_customers JOIN known_transactions USING (moment, customer_id)
GROUP BY ALL
