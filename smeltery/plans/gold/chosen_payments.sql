-- uses: silver_payments
SELECT DISTINCT ON (order_id) order_id, payment_method, status
FROM silver_payments
ORDER BY payment_id, payment_method, amount, currency, status
