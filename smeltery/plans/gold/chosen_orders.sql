-- uses: silver_orders
SELECT DISTINCT ON (order_id) order_id, order_status, channel
FROM silver_orders
ORDER BY ingested_at DESC, customer_id, order_date, order_status, channel
