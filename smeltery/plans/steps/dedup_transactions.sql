-- uses: sales_records
SELECT DISTINCT ON (
    sale_id, serial, customer_id, email, full_name, sku, description, quantity, unit_price, currency, payment_method,
    amount
) sale_id, * EXCLUDE (sale_id, serial, trans_id, file_name, source_format)
FROM (
    SELECT * REPLACE (
            coalesce(@non_blank(order_id), 'UNKNOWN_Order') AS order_id,
            coalesce(@date_value(order_date), DATE '1900-01-01') AS order_date
        ),
        coalesce(@non_blank(trans_id), 'TEMP-' || ifnull(order_id, 'UNK') || '-') AS sale_id,
        if(@non_blank(trans_id) IS NULL, row_number() OVER (), 0) AS serial
    FROM sales_records
    WHERE trans_id IS NOT NULL
)
ORDER BY ingested_at DESC, order_id, order_date
