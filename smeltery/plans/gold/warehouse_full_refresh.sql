-- uses: silver_transactions, gold_fact_sales, gold_dim_customers, gold_dim_products
SELECT 'silver_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids
FROM silver_customers
UNION ALL SELECT 'silver_orders', count(*), count(DISTINCT order_id) FROM silver_orders
UNION ALL SELECT 'silver_products', count(*), count(DISTINCT sku) FROM silver_products
UNION ALL SELECT 'silver_transactions', count(*), count(DISTINCT transaction_id) FROM silver_transactions
UNION ALL SELECT 'silver_payments', count(*), count(DISTINCT payment_id) FROM silver_payments
UNION ALL SELECT 'gold_fact_sales', count(*), count(DISTINCT transaction_id) FROM gold_fact_sales
UNION ALL SELECT 'gold_dim_customers', count(*), count(DISTINCT customer_id) FROM gold_dim_customers
UNION ALL SELECT 'gold_dim_products', count(*), count(DISTINCT sku) FROM gold_dim_products
