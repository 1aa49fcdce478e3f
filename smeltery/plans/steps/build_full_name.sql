SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name FROM raw_customers_a
