-- uses: union_orders
SELECT order_id, order_date, coalesce(@date_value(order_date), DATE '1900-01-01') AS parsed FROM union_orders
