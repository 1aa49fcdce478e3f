-- uses: silver_transactions
SELECT transaction_id, order_id, order_date, customer_id, sku, amount, currency, ingested_at,
    concat_ws(
        ',',
        if(order_id = 'UNKNOWN_Order', 'order_id', NULL),
        if(order_date = DATE '1900-01-01', 'order_date', NULL),
        if(customer_id = 'UNKNOWN_CUSTID', 'customer_id', NULL),
        if(full_name = 'UNKNOWN_NAME', 'full_name', NULL),
        if(email = 'ivalid_email', 'email', NULL),
        if(sku = 'UNKNOWN_SKU', 'sku', NULL),
        if(description = 'no description', 'description', NULL)
    ) AS bad_fields
FROM silver_transactions
WHERE bad_fields <> ''
