-- uses: union_customers
SELECT DISTINCT ON (customer_id, email, full_name) * EXCLUDE (source_system)
FROM union_customers
ORDER BY ingested_at DESC, loyalty_tier, signup_source, is_active
