-- uses: silver_products
SELECT * EXCLUDE (file_name, ingested_at) FROM silver_products
