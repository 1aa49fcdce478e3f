-- uses: silver_transactions, silver_orders, silver_customers, chosen_products
WITH latest_orders AS (
    SELECT DISTINCT ON (order_id) * FROM silver_orders ORDER BY ingested_at DESC, customer_id, order_date
), latest_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM silver_customers ORDER BY ingested_at DESC, full_name, clean_email
), offers AS (
    SELECT transaction_id, t.order_id,
        unnest(['order_date', 'customer_id', 'full_name', 'email', 'description']) AS field_name,
        unnest([
            if(t.order_date = DATE '1900-01-01', o.order_date::VARCHAR, NULL),
            if(t.customer_id = 'UNKNOWN_CUSTID', o.customer_id, NULL),
            if(t.full_name = 'UNKNOWN_NAME', c.full_name, NULL),
            if(t.email = 'ivalid_email', c.clean_email, NULL),
            if(t.description = 'no description', p.product_name, NULL)
        ]) AS suggested_value
    FROM silver_transactions t
    LEFT JOIN latest_orders o ON o.order_id = t.order_id
    LEFT JOIN latest_customers c ON c.customer_id = t.customer_id
    LEFT JOIN chosen_products p ON p.sku = t.sku
)
SELECT * FROM offers
WHERE @non_blank(suggested_value) IS NOT NULL AND suggested_value NOT IN (
    'Unknown', '1900-01-01', 'UNKNOWN_Order', 'UNKNOWN_CUSTID', 'UNKNOWN_NAME', 'ivalid_email', 'UNKNOWN_SKU',
    'no description'
)
