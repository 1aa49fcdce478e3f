-- uses: silver_customers
SELECT DISTINCT ON (customer_id) customer_id, loyalty_tier, is_active AS customer_status
FROM silver_customers
ORDER BY ingested_at DESC, full_name, clean_email, loyalty_tier, signup_source
