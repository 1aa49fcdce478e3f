-- uses: customer_addresses
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM customer_addresses a JOIN customer_addresses b USING (address)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM customer_addresses
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reachable GROUP BY ALL
