-- uses: silver_transactions, chosen_orders
SELECT order_date, channel, currency, count(*) AS n_sales, sum(@cents(amount)) AS total_amount
FROM silver_transactions LEFT JOIN chosen_orders USING (order_id)
GROUP BY ALL
