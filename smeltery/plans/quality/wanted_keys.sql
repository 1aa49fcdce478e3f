-- uses: silver_transactions
SELECT lookup_name, key_value, count(*) AS n_transactions, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (
    SELECT unnest(['customers', 'orders', 'products', 'payments']) AS lookup_name,
        unnest([customer_id, order_id, sku, order_id]) AS key_value, ingested_at
    FROM silver_transactions
)
GROUP BY ALL
