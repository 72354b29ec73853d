-- For the rules that judge the value of one column, the values that do not meet them.
WITH judged AS (
    SELECT v, CASE v.rule WHEN 'valid_email' THEN email WHEN 'valid_channel' THEN preferred_channel
                          WHEN 'valid_income_range' THEN income_range WHEN 'valid_risk_segment' THEN risk_segment
                          WHEN 'valid_phone_number_lenght' THEN phone_number_length::VARCHAR END AS value
    FROM (SELECT *, unnest(verdicts) AS v FROM customer_verdicts)
    UNION ALL
    SELECT unnest(verdicts), txn_type FROM transaction_verdicts
)
SELECT v.rule AS rule, value, count(*) AS row_count FROM judged WHERE v.met IS NOT TRUE GROUP BY ALL
