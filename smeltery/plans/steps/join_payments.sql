-- uses: enriched_sales
SELECT sale_id, order_id, payment_method, status FROM enriched_sales
