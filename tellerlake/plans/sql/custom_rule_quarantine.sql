SELECT * EXCLUDE (exported_at, inserted_at, verdicts),
       coalesce(array_to_string([v.rule FOR v IN verdicts IF NOT v.met], ','), '') AS failed_rules,
       coalesce(array_to_string([v.rule FOR v IN verdicts IF v.met IS NULL], ','), '') AS undecided_rules,
       (verdicts[1].met AND verdicts[2].met) IS TRUE AS kept
FROM (
    SELECT *, [
        {'rule': 'amount_in_range', 'met': abs(txn_amount) <= 10000},
        {'rule': 'not_future_dated', 'met': txn_date <= exported_at::DATE},
        {'rule': 'known_channel', 'met': txn_channel <> 'UNKNOW'},
        {'rule': 'not_overdrawn', 'met': balance >= 0}
    ] AS verdicts
    FROM clean_transactions
)
WHERE failed_rules <> '' OR undecided_rules <> ''
