-- uses: silver_transactions, chosen_customers
SELECT customer_id, currency, loyalty_tier, count(*) AS n_sales,
    count(DISTINCT order_id) FILTER (order_id <> 'UNKNOWN_Order') AS n_orders,
    count(DISTINCT sku) FILTER (sku <> 'UNKNOWN_SKU') AS n_products,
    min(order_date) FILTER (order_date <> DATE '1900-01-01') AS first_order_date,
    max(order_date) FILTER (order_date <> DATE '1900-01-01') AS last_order_date,
    sum(@cents(amount)) AS total_amount
FROM silver_transactions LEFT JOIN chosen_customers USING (customer_id)
GROUP BY ALL
