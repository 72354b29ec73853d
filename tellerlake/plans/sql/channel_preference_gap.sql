SELECT customer_id, preferred_channel, first(txn_channel ORDER BY uses DESC, txn_channel) AS top_channel,
       count(*) AS txn_count, count(*) FILTER (txn_channel = preferred_channel) / count(*) AS preferred_share,
       count(*) FILTER (channel_type = 'DIGITAL') / count(*) AS digital_share
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, txn_channel) AS uses FROM customer_transactions)
GROUP BY customer_id, preferred_channel
