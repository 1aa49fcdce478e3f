-- uses: union_customers
SELECT customer_id, full_name, email, source_system, ingested_at, count(*) AS duplicates_count
FROM union_customers
GROUP BY ALL
