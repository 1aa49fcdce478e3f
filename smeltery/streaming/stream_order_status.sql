-- uses: silver_orders
SELECT DISTINCT ON (order_id) *, count(*) OVER whole_order AS n_rows, min(ingested_at) OVER whole_order AS first_seen
FROM silver_orders
WINDOW whole_order AS (PARTITION BY order_id)
ORDER BY ingested_at DESC, customer_id, order_date, order_status, channel
