SELECT * EXCLUDE (file_name)
FROM (FROM raw_orders_a UNION ALL BY NAME FROM raw_orders_c)
