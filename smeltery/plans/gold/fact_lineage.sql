-- uses: ranked_copies
WITH sales AS (
    SELECT DISTINCT ON (order_id, order_date, full_name) *
    FROM ranked_copies
    WHERE copy_no = 1 AND id_origin <> 'absent'
    ORDER BY sale_id, customer_id, email, sku, description, quantity, unit_price, currency, payment_method, amount,
        ingested_at, delivery.file_name
), versions AS (
    SELECT DISTINCT ON (customer_id, email, customer_name) *
    FROM (
        SELECT *, first_name || ' ' || last_name AS customer_name, loyalty_tier AS segment FROM raw_customers_a
        UNION ALL BY NAME FROM raw_customers_c
    )
    ORDER BY ingested_at DESC, segment, signup_source, is_active, file_name
), customer_files AS (
    SELECT DISTINCT ON (customer_id) customer_id, file_name AS customer_file
    FROM versions
    WHERE is_active = 'true'
    ORDER BY ingested_at DESC, coalesce(@non_blank(customer_name), 'Unknown'),
        if(regexp_matches(email, '(?s)@.*[.]'), lower(trim(email, ' ')), NULL), segment, signup_source, file_name
), order_files AS (
    SELECT DISTINCT ON (order_id) order_id, file_name AS order_file
    FROM (FROM raw_orders_a UNION ALL BY NAME FROM raw_orders_c)
    WHERE NOT regexp_matches(order_id, '^---|END OF FILE')
    ORDER BY ingested_at DESC, customer_id, coalesce(@date_value(order_date), DATE '1900-01-01'), order_status, channel,
        file_name
), product_files AS (
    SELECT DISTINCT ON (sku) sku, file_name AS product_file
    FROM raw_products
    WHERE is_active ILIKE 'true'
    ORDER BY ingested_at DESC, product_name, category, abs(unit_price), currency, is_active, file_name
), payment_files AS (
    SELECT DISTINCT ON (order_id) order_id, file_name AS payment_file
    FROM raw_payments
    WHERE payment_id IS NOT NULL
    ORDER BY payment_id, payment_method, amount, currency, status, ingested_at DESC, file_name
)
SELECT order_id, order_date, full_name AS customer_name, transaction_id, delivery.file_name AS transaction_file,
    delivery.n_copies, delivery.first_seen, customer_file, order_file, product_file, payment_file
FROM sales
LEFT JOIN customer_files USING (customer_id)
LEFT JOIN order_files USING (order_id)
LEFT JOIN product_files USING (sku)
LEFT JOIN payment_files USING (order_id)
