-- uses: raw_cells
SELECT table_name, column_name, raw_value, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
    min(ingested_at) AS first_seen
FROM raw_cells
WHERE trim(raw_value, ' ') <> '' AND CASE
    WHEN column_name = 'order_date' THEN @date_value(raw_value) IS NULL
    WHEN column_name = 'quantity' THEN try_cast(abs(@whole_value(raw_value)) AS BIGINT) IS NULL
    WHEN column_name IN ('unit_price', 'amount') THEN @number_value(raw_value) IS NULL
END
GROUP BY ALL
