-- uses: union_customers
SELECT customer_id, source_system, if(regexp_matches(email, '(?s)@.*[.]'), @repaired_address(email), NULL) AS address
FROM union_customers
WHERE trim(customer_id, ' ') <> ''
