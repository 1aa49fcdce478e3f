-- uses: union_customers
SELECT source_system, customer_id, email,
    if(regexp_matches(email, '(?s)@.*[.]'), lower(trim(email, ' ')), NULL) AS clean_email
FROM union_customers
