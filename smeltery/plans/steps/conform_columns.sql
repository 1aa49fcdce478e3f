-- uses: union_customers
SELECT * FROM union_customers WHERE source_system = 'CLIENT_C'
