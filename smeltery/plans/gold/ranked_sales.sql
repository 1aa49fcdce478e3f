-- The clean transactions; sale_no is 1 for the one that the fact keeps.
-- uses: ranked_copies
SELECT * EXCLUDE (id_origin, source_format, delivery, copy_no),
    row_number() OVER (
        PARTITION BY order_id, order_date, full_name
        ORDER BY sale_id, customer_id, email, sku, description, quantity, unit_price, currency, payment_method, amount,
            ingested_at
    ) AS sale_no
FROM ranked_copies
WHERE copy_no = 1 AND id_origin <> 'absent'
