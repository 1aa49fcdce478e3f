-- uses: raw_cells
SELECT table_name, column_name, count(file_name) AS n_rows,
    count(file_name) FILTER (raw_value IS NULL) AS n_null,
    count(*) FILTER (trim(raw_value, ' ') = '') AS n_blank,
    count(DISTINCT raw_value) AS n_distinct,
    max(length(raw_value))::INTEGER AS max_length,
    first(raw_value ORDER BY frequency DESC, raw_value) AS top_value,
    max(frequency) AS top_count
FROM (SELECT *, count(raw_value) OVER (PARTITION BY table_name, column_name, raw_value) AS frequency FROM raw_cells)
GROUP BY ALL
