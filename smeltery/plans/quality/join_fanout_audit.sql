-- uses: wanted_keys, offered_keys
SELECT lookup_name, key_value, n_transactions, count(*) AS n_matches, n_transactions * (count(*) - 1) AS extra_rows,
    count(DISTINCT pair) AS n_variants
FROM wanted_keys JOIN offered_keys USING (lookup_name, key_value)
GROUP BY lookup_name, key_value, n_transactions
HAVING count(*) > 1
