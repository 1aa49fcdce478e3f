-- uses: silver_products
SELECT DISTINCT ON (sku) sku, product_name, category
FROM silver_products
ORDER BY ingested_at DESC, product_name, category
