-- uses: customer_addresses
WITH per_client AS (
    SELECT customer_id, source_system, count(*) AS n, list(DISTINCT address) FILTER (address IS NOT NULL) AS known
    FROM customer_addresses
    GROUP BY ALL
)
SELECT customer_id, a.n AS rows_a, c.n AS rows_c,
    CASE list_has_any(a.known, c.known) WHEN true THEN 'same' WHEN false THEN 'different' ELSE 'unknown' END AS verdict
FROM per_client a JOIN per_client c USING (customer_id)
WHERE a.source_system = 'CLIENT_A' AND c.source_system = 'CLIENT_C'
