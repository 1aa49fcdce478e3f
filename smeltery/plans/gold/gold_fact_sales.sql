-- uses: enriched_sales
SELECT transaction_id, order_id, order_date, amount, currency, customer_name, email, loyalty_tier, customer_status,
    order_status, channel, product_name, category, payment_method, status, amount_quality_status, row_num
FROM enriched_sales
WHERE sale_no = 1
