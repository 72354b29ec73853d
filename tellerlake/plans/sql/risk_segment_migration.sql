WITH years AS (
    SELECT unnest(generate_series(min(year(__START_AT)), max(year(__START_AT))))::INT AS report_year FROM scd2_customers
), moves AS (
    SELECT report_year, customer_id,
           coalesce(arg_max(risk_segment, __START_AT) FILTER (year(__START_AT) < report_year), 'NONE') AS from_segment,
           arg_max(risk_segment, __START_AT) AS to_segment
    FROM scd2_customers JOIN years ON year(__START_AT) <= report_year
    GROUP BY report_year, customer_id
)
SELECT report_year, from_segment, to_segment, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY report_year, from_segment) AS share
FROM moves
GROUP BY report_year, from_segment, to_segment
