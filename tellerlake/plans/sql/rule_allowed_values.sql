SELECT * FROM refused_values
WHERE rule IN ('valid_channel', 'valid_income_range', 'valid_risk_segment', 'valid_txn_type')
