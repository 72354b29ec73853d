SELECT file_id, exported_at, count(*) AS landed_rows FROM ingest_transactions GROUP BY ALL
