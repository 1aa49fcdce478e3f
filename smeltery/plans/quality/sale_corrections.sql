-- uses: sales_records
WITH copies AS (
    SELECT * REPLACE (
        coalesce(@non_blank(order_id), 'UNKNOWN_Order') AS order_id,
        coalesce(@date_value(order_date), DATE '1900-01-01') AS order_date
    ), @non_blank(trans_id) AS transaction_id
    FROM sales_records
    WHERE transaction_id IS NOT NULL
), sales AS (
    SELECT transaction_id, currency, amount, count(*) AS n_copies,
        first(c.order_id ORDER BY ingested_at, c.order_id, c.order_date) AS first_order_id,
        first(c.order_date ORDER BY ingested_at, c.order_id, c.order_date) AS first_order_date,
        min(ingested_at) AS first_loaded_at,
        first(c.order_id ORDER BY ingested_at DESC, c.order_id, c.order_date) AS order_id,
        first(c.order_date ORDER BY ingested_at DESC, c.order_id, c.order_date) AS order_date,
        max(ingested_at) AS last_loaded_at
    FROM copies c
    GROUP BY transaction_id, customer_id, email, full_name, sku, description, quantity, unit_price, currency,
        payment_method, amount
)
SELECT * FROM sales WHERE (first_order_id, first_order_date) <> (order_id, order_date)
