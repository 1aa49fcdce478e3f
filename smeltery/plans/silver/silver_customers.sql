-- uses: dedup_customers
SELECT customer_id,
    coalesce(@non_blank(full_name), 'Unknown') AS full_name,
    if(regexp_matches(email, '(?s)@.*[.]'), lower(trim(email, ' ')), NULL) AS clean_email,
    loyalty_tier, signup_source, is_active, ingested_at, 1 AS row_num
FROM dedup_customers
WHERE customer_id IS NOT NULL AND is_active = 'true'
