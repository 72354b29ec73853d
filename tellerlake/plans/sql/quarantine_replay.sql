WITH repaired AS (
    SELECT * REPLACE (
        trim(email, ' ') AS email,
        trim(preferred_channel, ' ') AS preferred_channel,
        if(trim(income_range, ' ') = 'VERY HIGH', 'VERY_HIGH', trim(income_range, ' ')) AS income_range,
        if(trim(risk_segment, ' ') = 'UNKNOWN', 'UNKNOW', trim(risk_segment, ' ')) AS risk_segment
    )
    FROM quarantined_customers
    WHERE list_has_all(['valid_email', 'valid_channel', 'valid_income_range', 'valid_risk_segment'],
                       split(failed_rules, ','))
), recovered AS (
    SELECT * EXCLUDE (file_id, phone_number_length, inserted_at, failed_rules)
    FROM repaired
    WHERE regexp_matches(email, '^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(.[a-zA-Z0-9-]+)*.[a-zA-Z]{2,}$', 's')
      AND preferred_channel IN ('ONLINE', 'MOBILE', 'BRANCH', 'ATM')
      AND income_range IN ('HIGH', 'MEDIUM', 'LOW', 'VERY_HIGH')
      AND risk_segment IN ('LOW', 'MEDIUM', 'HIGH', 'UNKNOW')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY (exported_at, name, dob, gender, city, join_date, status, email, phone_number, preferred_channel,
                  occupation, income_range, risk_segment) DESC
    )
)
SELECT recovered.*,
       CASE WHEN last_valid_at IS NULL THEN 'inserted' WHEN exported_at > last_valid_at THEN 'updated'
            ELSE 'superseded' END AS outcome
FROM recovered
LEFT JOIN (SELECT customer_id, max(exported_at) AS last_valid_at FROM validated_customers GROUP BY ALL)
    USING (customer_id)
