-- One row per row and text field of the raw tables. An empty table gives one per field, with a null file_name.
SELECT 'raw_transactions' AS table_name, *
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_transactions r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at))))
UNION ALL SELECT 'raw_customers_a' AS table_name, *
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_customers_a r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at))))
UNION ALL SELECT 'raw_customers_c' AS table_name, *
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_customers_c r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at))))
UNION ALL SELECT 'raw_orders_a' AS table_name, *
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_orders_a r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at))))
UNION ALL SELECT 'raw_orders_c' AS table_name, *
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_orders_c r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at))))
UNION ALL SELECT 'raw_products' AS table_name, * EXCLUDE (unit_price)
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_products r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at, unit_price))))
UNION ALL SELECT 'raw_payments' AS table_name, * EXCLUDE (amount)
FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN raw_payments r ON true)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, ingested_at, amount))))
