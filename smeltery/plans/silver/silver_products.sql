SELECT * REPLACE (abs(unit_price) AS unit_price)
FROM raw_products
WHERE sku IS NOT NULL AND is_active ILIKE 'true'
