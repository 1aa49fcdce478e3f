-- uses: silver_customers
SELECT * EXCLUDE (signup_source, ingested_at, row_num) RENAME (clean_email AS email) FROM silver_customers
