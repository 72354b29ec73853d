SELECT * EXCLUDE (__END_AT) FROM scd2_transactions WHERE __END_AT IS NULL
