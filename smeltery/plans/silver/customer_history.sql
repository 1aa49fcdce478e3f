-- uses: union_customers
WITH per_load AS (
    SELECT DISTINCT ON (source_system, customer_id, ingested_at) *
    FROM union_customers
    WHERE customer_id IS NOT NULL
    ORDER BY loyalty_tier, is_active
), changes AS (
    SELECT * FROM per_load
    WINDOW loads AS (PARTITION BY source_system, customer_id ORDER BY ingested_at)
    QUALIFY row_number() OVER loads = 1
        OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER loads
        OR is_active IS DISTINCT FROM lag(is_active) OVER loads
)
SELECT source_system, customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY source_system, customer_id ORDER BY ingested_at) AS valid_to,
    loyalty_tier, is_active, valid_to IS NULL AS is_current
FROM changes
