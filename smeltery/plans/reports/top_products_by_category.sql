-- uses: silver_transactions, chosen_products
SELECT category, currency,
    row_number() OVER (PARTITION BY category, currency ORDER BY total_amount DESC, sku)::INTEGER AS sales_rank,
    sku, product_name, n_sales, total_amount
FROM (
    SELECT category, currency, sku, product_name, count(*) AS n_sales, sum(@cents(amount)) AS total_amount
    FROM silver_transactions JOIN chosen_products USING (sku)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
