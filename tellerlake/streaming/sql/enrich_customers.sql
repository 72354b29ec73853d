SELECT * EXCLUDE (lived, stayed),
       floor(lived / 12)::BIGINT AS customer_age,
       (DATE '2026-03-27' - join_date)::INT AS tenure_days,
       round(stayed)::BIGINT::DOUBLE AS tenure_months,
       round(stayed / 12)::BIGINT::DOUBLE AS tenure_years,
       dob NOT BETWEEN DATE '1900-01-01' AND DATE '2026-03-27' AS dof_out_of_range_date_flag,
       TIMESTAMP '2026-03-27' AS transformation_date
FROM (
    SELECT *,
           12 * (2026 - year(dob)) + (3 - month(dob)) + (27 - day(dob)) / 31 AS lived,
           12 * (2026 - year(join_date)) + (3 - month(join_date)) + (27 - day(join_date)) / 31 AS stayed
    FROM validated_customers
)
