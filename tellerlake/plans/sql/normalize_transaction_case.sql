SELECT column_name, raw_value, upper(raw_value) AS cleaned_value, count(*) AS row_count
FROM (
    UNPIVOT (SELECT account_type, txn_type, txn_channel FROM landing_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_value
)
WHERE raw_value <> cleaned_value
GROUP BY ALL
