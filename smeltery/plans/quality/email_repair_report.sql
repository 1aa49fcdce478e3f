-- uses: raw_cells
SELECT table_name,
    CASE
        WHEN @non_blank(raw_value) IS NULL THEN 'missing'
        WHEN NOT regexp_matches(raw_value, '(?s)@.*[.]') THEN 'invalid'
        WHEN regexp_matches(raw_value, '@@|[.][.]') THEN 'repaired'
        WHEN raw_value <> lower(trim(raw_value, ' ')) THEN 'normalized'
        ELSE 'clean'
    END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT nullif(@repaired_address(raw_value), '')) AS n_addresses
FROM raw_cells
WHERE column_name = 'email' AND file_name IS NOT NULL
GROUP BY ALL
