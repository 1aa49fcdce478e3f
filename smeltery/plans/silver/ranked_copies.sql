-- Every record in its clean form; copy_no is 1 for the copy of a sale that wins.
-- uses: sales_records
WITH dated AS (
    SELECT *,
        @non_blank(trans_id) AS given_id,
        coalesce(@non_blank(order_id), 'UNKNOWN_Order') AS clean_order_id,
        coalesce(@date_value(order_date), DATE '1900-01-01') AS clean_date,
        row_number() OVER () AS serial
    FROM sales_records
)
SELECT
    coalesce(given_id, 'TEMP-' || ifnull(r.order_id, 'UNK') || '-') AS sale_id,
    sale_id || if(given_id IS NULL, serial::VARCHAR, '') AS transaction_id,
    clean_order_id AS order_id,
    clean_date AS order_date,
    ifnull(@non_blank(r.customer_id), 'UNKNOWN_CUSTID') AS customer_id,
    ifnull(@non_blank(r.full_name), 'UNKNOWN_NAME') AS full_name,
    ifnull(nullif(@repaired_address(r.email), ''), 'ivalid_email') AS email,
    ifnull(@non_blank(r.sku), 'UNKNOWN_SKU') AS sku,
    ifnull(@non_blank(r.description), 'no description') AS description,
    quantity, unit_price, currency, payment_method, amount, ingested_at,
    CASE amount > 0 WHEN true THEN 'OK' WHEN false THEN 'WARNING: Zero or Negative Value'
        ELSE 'ERROR: Missing Revenue' END AS amount_quality_status,
    1 AS row_num,
    CASE WHEN trans_id IS NULL THEN 'absent' WHEN given_id IS NULL THEN 'empty' ELSE 'given' END AS id_origin,
    source_format,
    {
        file_name: file_name,
        n_copies: if(given_id IS NULL, 1, count(*) OVER all_copies),
        first_seen: if(given_id IS NULL, ingested_at, min(ingested_at) OVER all_copies)
    } AS delivery,
    if(given_id IS NULL, 1, row_number() OVER (
        all_copies ORDER BY ingested_at DESC, clean_order_id, clean_date, source_format
    )) AS copy_no
FROM dated r
WINDOW all_copies AS (
    PARTITION BY given_id, r.customer_id, r.email, r.full_name, r.sku, r.description, quantity, unit_price, currency,
        payment_method, amount
)
