-- uses: union_orders
SELECT * FROM union_orders WHERE NOT regexp_matches(order_id, '^---|END OF FILE')
