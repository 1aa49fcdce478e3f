-- uses: ranked_copies, chosen_customers, chosen_orders, chosen_products, chosen_payments
SELECT transaction_id, order_id, order_date, customer_id, sku, amount, currency, full_name AS customer_name, email,
    loyalty_tier, customer_status, order_status, channel, product_name, category, chosen_payments.payment_method,
    status, amount_quality_status, source_format, id_origin
FROM ranked_copies
LEFT JOIN chosen_customers USING (customer_id)
LEFT JOIN chosen_orders USING (order_id)
LEFT JOIN chosen_products USING (sku)
LEFT JOIN chosen_payments USING (order_id)
WHERE copy_no = 1 AND (id_origin <> 'absent' OR amount IS NOT NULL)
