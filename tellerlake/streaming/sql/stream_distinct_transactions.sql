SELECT DISTINCT * EXCLUDE (file_id, exported_at, inserted_at) FROM validated_transactions
