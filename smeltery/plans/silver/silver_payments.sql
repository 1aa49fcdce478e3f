SELECT * EXCLUDE (file_name, ingested_at) FROM raw_payments WHERE payment_id IS NOT NULL
