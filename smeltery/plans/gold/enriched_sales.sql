-- uses: ranked_sales, chosen_customers, chosen_orders, chosen_products, chosen_payments
SELECT *
FROM (SELECT * EXCLUDE (payment_method) RENAME (full_name AS customer_name) FROM ranked_sales)
LEFT JOIN chosen_customers USING (customer_id)
LEFT JOIN chosen_orders USING (order_id)
LEFT JOIN chosen_products USING (sku)
LEFT JOIN chosen_payments USING (order_id)
