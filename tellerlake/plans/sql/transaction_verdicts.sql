SELECT *, [
    {'rule': 'valid_account_id', 'action': 'fail', 'met': account_id NOTNULL},
    {'rule': 'valid_customer_id', 'action': 'drop', 'met': customer_id NOTNULL},
    {'rule': 'valid_account_type', 'action': 'drop', 'met': account_type NOTNULL},
    {'rule': 'valid_balance', 'action': 'drop', 'met': balance NOTNULL},
    {'rule': 'valid_txn_id', 'action': 'drop', 'met': txn_id NOTNULL},
    {'rule': 'valid_txn_date', 'action': 'drop', 'met': txn_date NOTNULL},
    {'rule': 'valid_txn_amount', 'action': 'drop', 'met': txn_amount NOTNULL},
    {'rule': 'valid_txn_channel', 'action': 'drop', 'met': txn_channel NOTNULL},
    {'rule': 'valid_txn_type', 'action': 'drop', 'met': coalesce(txn_type IN ('DEBIT', 'CREDIT'), false)},
    {'rule': 'valid_transaction', 'action': 'drop',
     'met': (txn_type = 'DEBIT' AND txn_amount < 0) OR (txn_type = 'CREDIT' AND txn_amount > 0)}
] AS verdicts,
len([v FOR v IN verdicts IF v.met IS NOT TRUE]) = 0 AS passes,
[v.rule FOR v IN verdicts IF NOT v.met] AS broken
FROM clean_transactions
