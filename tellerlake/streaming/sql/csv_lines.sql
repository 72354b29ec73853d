-- Every waiting line with its unquoted fields, its file's export time, and its position among the non-blank lines.
SELECT feed, file_id, make_timestamp(epoch_us(max(exported_at) OVER (PARTITION BY feed, file_id))) AS exported_at,
       if(filled, count(*) FILTER (filled) OVER (PARTITION BY feed, file_id ORDER BY line_no), 0) AS place,
       [
           nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
           FOR cell IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS cells,
       [if(regexp_full_match(cell, '[+-]?\d+'), try_cast(cell AS BIGINT), NULL) FOR cell IN cells] AS ids,
       [if(regexp_full_match(cell, '[+-]?[0-9.]+'), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS amounts,
       [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'), try_cast(cell AS DATE), NULL) FOR cell IN cells] AS dates
FROM (
    SELECT *, regexp_matches(line, '[^\x00-\x20]') AS filled
    FROM (SELECT 'customers' AS feed, * FROM customer_csv UNION ALL SELECT 'transactions', * FROM transaction_csv)
)
