-- uses: silver_customers, silver_orders, silver_products, silver_payments
SELECT 'customers' AS lookup_name, customer_id AS key_value, [loyalty_tier, is_active] AS pair FROM silver_customers
UNION ALL SELECT 'orders', order_id, [order_status, channel] FROM silver_orders
UNION ALL SELECT 'products', sku, [product_name, category] FROM silver_products
UNION ALL SELECT 'payments', order_id, [payment_method, status] FROM silver_payments
