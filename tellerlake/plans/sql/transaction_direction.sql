SELECT txn_id, txn_type, txn_direction FROM scd2_current_rows
