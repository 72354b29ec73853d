SELECT field, value,
       count(*) FILTER (
           (female OR field = 'gender') AND (active OR field = 'status') AND (high OR field = 'risk_segment')
       ) AS customer_count
FROM (
    UNPIVOT (SELECT *, gender = 'FEMALE' AS female, status = 'ACTIVE' AS active, risk_segment = 'HIGH' AS high
             FROM customer_summary)
    ON gender, name, status, risk_segment, income_range, city INTO NAME field VALUE value
)
GROUP BY field, value
