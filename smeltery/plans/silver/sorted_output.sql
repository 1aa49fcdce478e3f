-- uses: silver_customers
SELECT row_number() OVER (ORDER BY full_name, customer_id, clean_email, loyalty_tier) AS sort_position,
    full_name, customer_id, clean_email, loyalty_tier
FROM silver_customers
