WITH landing_customers AS (FROM ingest_customers), landing_transactions AS (FROM ingest_transactions)
SELECT feed, file_id, if(feed = 'customers', 'valid_customer_id', 'valid_account_id') AS rule,
       count(passes) AS record_count, count(*) FILTER (NOT verdicts[1].met) AS violations,
       if(violations > 0, 'refused', 'accepted') AS outcome,
       if(violations > 0, 0, count(*) FILTER (passes)) AS published_rows
FROM (SELECT DISTINCT feed, file_id FROM csv_lines) LEFT JOIN (${feed_verdicts}) USING (feed, file_id)
GROUP BY feed, file_id
