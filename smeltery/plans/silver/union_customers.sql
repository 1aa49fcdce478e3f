SELECT customer_id, first_name || ' ' || last_name AS full_name, email, loyalty_tier, signup_source, is_active,
    ingested_at, 'CLIENT_A' AS source_system
FROM raw_customers_a
UNION ALL
SELECT customer_id, customer_name, email, segment, NULL, is_active, ingested_at, 'CLIENT_C'
FROM raw_customers_c
