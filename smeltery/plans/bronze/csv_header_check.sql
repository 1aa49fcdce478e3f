-- uses: stage_manifest
WITH layouts (feed, fields) AS (
    VALUES
        ('customers_a', 'customer_id,first_name,last_name,email,loyalty_tier,signup_source,is_active'),
        ('customers_c', 'customer_id,customer_name,email,segment,is_active'),
        ('orders_a', 'order_id,customer_id,order_date,order_status,channel'),
        ('orders_c', 'order_id,customer_id,order_date,order_status'),
        ('products', 'sku,product_name,category,unit_price,currency,is_active'),
        ('payments', 'payment_id,order_id,payment_method,amount,currency,status')
), headers AS (
    SELECT file_name, feed,
        nullif(split_part(replace(content, e'\r\n', e'\n'), e'\n', 1), '') AS line,
        lower(regexp_replace(line, '[\s"\x{FEFF}]', '', 'g')) AS header
    FROM landed_csv JOIN stage_manifest USING (file_name)
    WHERE file_kind = 'csv'
), compared AS (
    SELECT file_name, h.feed, by_header.feed AS header_feed,
        split(header, ',') AS found, split(by_name.fields, ',') AS declared
    FROM headers h
    LEFT JOIN layouts by_name ON by_name.feed = h.feed
    LEFT JOIN layouts by_header ON by_header.fields = h.header
)
SELECT file_name, feed, header_feed,
    CASE
        WHEN found IS NULL THEN 'no_header'
        WHEN feed = header_feed THEN 'ok'
        WHEN header_feed IS NOT NULL THEN 'misnamed'
        WHEN feed IS NULL THEN 'unknown_feed'
        WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
        ELSE 'changed'
    END AS verdict,
    if(found IS NULL, NULL, array_to_string([f FOR f IN declared IF f NOT IN found], ',')) AS missing_fields,
    if(declared IS NULL, NULL, array_to_string(
        [f FOR f, place IN found IF f NOT IN declared AND place = list_position(found, f)], ','
    )) AS unexpected_fields
FROM compared
