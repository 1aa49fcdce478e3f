-- uses: silver_orders
WITH per_load AS (
    SELECT order_id, ingested_at, min(lower(trim(order_status, ' '))) AS status
    FROM silver_orders
    WHERE trim(order_status, ' ') <> ''
    GROUP BY ALL
), entries AS (
    SELECT * FROM per_load
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at)
), changes AS (
    SELECT lag(status) OVER loads AS from_status, status AS to_status,
        (ingested_at::DATE - lag(ingested_at::DATE) OVER loads)::INTEGER AS days
    FROM entries
    WINDOW loads AS (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT from_status, to_status, count(*) AS n_changes,
    list(days ORDER BY days)[ceil(count(*) * 0.5)::BIGINT] AS median_days, max(days) AS max_days
FROM changes
WHERE from_status IS NOT NULL
GROUP BY ALL
