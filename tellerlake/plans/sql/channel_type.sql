SELECT txn_id, txn_channel, channel_type FROM scd2_current_rows
