SELECT *, [
    {'rule': 'valid_customer_id', 'action': 'fail', 'met': customer_id NOTNULL},
    {'rule': 'valid_customer_name', 'action': 'drop', 'met': name NOTNULL},
    {'rule': 'valid_dob', 'action': 'drop', 'met': dob NOTNULL},
    {'rule': 'valid_city', 'action': 'drop', 'met': city NOTNULL},
    {'rule': 'valid_join_date', 'action': 'drop', 'met': join_date NOTNULL},
    {'rule': 'valid_email', 'action': 'drop', 'met': coalesce(regexp_matches(
        email, '^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(.[a-zA-Z0-9-]+)*.[a-zA-Z]{2,}$', 's'), false)},
    {'rule': 'valid_phone', 'action': 'drop', 'met': phone_number NOTNULL},
    {'rule': 'valid_channel', 'action': 'drop',
     'met': coalesce(preferred_channel IN ('ONLINE', 'MOBILE', 'BRANCH', 'ATM'), false)},
    {'rule': 'valid_occupation', 'action': 'drop', 'met': occupation NOTNULL},
    {'rule': 'valid_income_range', 'action': 'drop',
     'met': coalesce(income_range IN ('HIGH', 'MEDIUM', 'LOW', 'VERY_HIGH'), false)},
    {'rule': 'valid_risk_segment', 'action': 'drop',
     'met': coalesce(risk_segment IN ('LOW', 'MEDIUM', 'HIGH', 'UNKNOW'), false)},
    {'rule': 'valid_gender', 'action': 'warn', 'met': gender NOTNULL},
    {'rule': 'valid_status', 'action': 'warn', 'met': status NOTNULL},
    {'rule': 'valid_phone_number_lenght', 'action': 'drop', 'met': phone_number_length = 13}
] AS verdicts,
len([v FOR v IN verdicts IF v.action <> 'warn' AND v.met IS NOT TRUE]) = 0 AS passes,
[v.rule FOR v IN verdicts IF NOT v.met] AS broken
FROM clean_customers
