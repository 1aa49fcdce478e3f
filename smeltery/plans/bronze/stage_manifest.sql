SELECT file_kind, file_name, octet_length(bytes) AS size_bytes, landed_at,
    CASE
        WHEN file_kind IN ('xml', 'json') THEN 'transactions'
        WHEN file_kind = 'dialects' OR file_name LIKE '%Customer.CSV' THEN 'customers_c'
        WHEN file_name LIKE '%Customer.csv' THEN 'customers_a'
        WHEN file_name LIKE '%Orders.csv' THEN 'orders_a'
        WHEN file_name LIKE '%Order.csv' THEN 'orders_c'
        WHEN file_name LIKE '%Product.csv' OR file_name LIKE '%Products.csv' THEN 'products'
        WHEN file_name LIKE '%Payments.csv' THEN 'payments'
    END AS feed,
    count(*) OVER (PARTITION BY file_kind, bytes) AS copies
FROM (
    SELECT 'xml' AS file_kind, file_name, landed_at, encode(content) AS bytes FROM landed_xml
    UNION ALL SELECT 'csv', file_name, landed_at, encode(content) FROM landed_csv
    UNION ALL SELECT 'json', file_name, landed_at, encode(content) FROM landed_json
    UNION ALL SELECT 'dialects', file_name, landed_at, content FROM landed_dialects
)
