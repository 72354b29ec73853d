WITH layouts (feed, header, id_places, amount_places, date_places) AS (
    VALUES
    ('customers', ['customer_id', 'name', 'dob', 'gender', 'city', 'join_date', 'status', 'email', 'phone_number',
                   'preferred_channel', 'occupation', 'income_range', 'risk_segment'], [1], [], [3, 6]),
    ('transactions', ['account_id', 'customer_id', 'account_type', 'balance', 'txn_id', 'txn_date', 'txn_type',
                      'txn_amount', 'txn_channel'], [1, 2, 5], [4, 8], [6])
)
SELECT feed, file_id,
       bool_or(place = 1 AND [lower(cell) FOR cell IN cells] IS NOT DISTINCT FROM header) AS header_matches,
       count(*) FILTER (place > 1) AS record_count,
       count(*) FILTER (place > 1 AND len(cells) < len(header)) AS short_records,
       count(*) FILTER (place > 1 AND len(cells) > len(header)) AS long_records,
       count(*) FILTER (place > 1 AND len(
           [p FOR p IN id_places IF cells[p] NOTNULL AND ids[p] ISNULL]
           || [p FOR p IN amount_places IF cells[p] NOTNULL AND amounts[p] ISNULL]
           || [p FOR p IN date_places IF cells[p] NOTNULL AND dates[p] ISNULL]) > 0) AS unparsable_records
FROM csv_lines JOIN layouts USING (feed)
GROUP BY feed, file_id
