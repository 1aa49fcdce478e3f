-- uses: raw_cells
SELECT *
FROM (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines FROM landed_csv)
    WHERE file_name IN (SELECT file_name FROM raw_cells WHERE table_name <> 'raw_transactions')
)
WHERE line_text <> ''
