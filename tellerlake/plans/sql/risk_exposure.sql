SELECT coalesce(c.risk_segment, 'NONE') AS risk_segment, account_type, count(*) AS account_count,
       count(*) FILTER (balance < 0) AS overdrawn_accounts,
       round(sum(if(balance > 0, balance, 0)::DECIMAL(32, 9)), 2)::DOUBLE AS deposits,
       round(sum(if(balance < 0, balance, 0)::DECIMAL(32, 9)), 2)::DOUBLE AS overdrafts
FROM account_snapshot LEFT JOIN scd1_customers c USING (customer_id)
GROUP BY ALL
