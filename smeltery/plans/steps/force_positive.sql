-- uses: sales_records
SELECT 'transactions' AS feed, trans_id, sku, quantity, unit_price, amount FROM sales_records
UNION ALL
SELECT 'products', NULL, sku, NULL, abs(unit_price), NULL FROM raw_products
