-- uses: union_customers, union_orders, ranked_copies
SELECT table_name, outcome, count(*) AS n_rows
FROM (
    SELECT 'silver_customers' AS table_name,
        CASE
            WHEN customer_id IS NULL THEN 'null_key'
            WHEN row_number() OVER versions > 1 THEN 'duplicate'
            WHEN is_active = 'true' THEN 'kept'
            ELSE 'inactive'
        END AS outcome
    FROM union_customers
    WINDOW versions AS (
        PARTITION BY customer_id, email, full_name ORDER BY ingested_at DESC, loyalty_tier, signup_source, is_active
    )
    UNION ALL
    SELECT 'silver_orders',
        CASE regexp_matches(order_id, '^---|END OF FILE') WHEN true THEN 'control_row' WHEN false THEN 'kept'
            ELSE 'null_key' END
    FROM union_orders
    UNION ALL
    SELECT 'silver_products', if(sku IS NULL, 'null_key', if(is_active ILIKE 'true', 'kept', 'inactive'))
    FROM raw_products
    UNION ALL
    SELECT 'silver_payments', if(payment_id IS NULL, 'null_key', 'kept') FROM raw_payments
    UNION ALL
    SELECT 'silver_transactions', if(id_origin = 'absent', 'null_key', if(copy_no > 1, 'duplicate', 'kept'))
    FROM ranked_copies
)
GROUP BY ALL
