-- One row per customer and export: the greatest, comparing columns from left to right.
SELECT * EXCLUDE (file_id, inserted_at, transformation_date)
FROM enrich_customers
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, exported_at
    ORDER BY (name, dob, gender, city, join_date, status, email, phone_number, preferred_channel, occupation,
              income_range, risk_segment) DESC
)
