-- uses: union_customers
SELECT 'customer_id' AS key_name, customer_id AS key_value, is_active, ingested_at
FROM union_customers
WHERE is_active = 'true'
UNION ALL
SELECT 'sku', sku, is_active, ingested_at FROM raw_products WHERE is_active ILIKE 'true'
