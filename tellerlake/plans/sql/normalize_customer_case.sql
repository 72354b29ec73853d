SELECT column_name, raw_value, if(column_name = 'email', lower(raw_value), upper(raw_value)) AS cleaned_value,
       count(*) AS row_count
FROM (
    UNPIVOT (SELECT name, city, status, preferred_channel, income_range, risk_segment, email FROM landing_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_value
)
WHERE raw_value <> cleaned_value
GROUP BY ALL
