-- uses: union_orders
SELECT * FROM union_orders WHERE order_id IS NOT NULL
