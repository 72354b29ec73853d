SELECT account_id, customer_id, upper(account_type) AS account_type, balance, txn_id, txn_date,
       CASE upper(txn_type) WHEN 'DEBITT' THEN 'DEBIT' WHEN 'CREDIIT' THEN 'CREDIT' ELSE upper(txn_type) END
           AS txn_type,
       txn_amount,
       CASE WHEN txn_channel IS NULL OR trim(txn_channel, ' ') = '' THEN 'UNKNOW' ELSE upper(txn_channel) END
           AS txn_channel,
       file_id, make_timestamp(epoch_us(exported_at)) AS exported_at, TIMESTAMP '2026-03-27' AS inserted_at
FROM landing_transactions
