WITH lags AS (
    SELECT date_trunc('month', ingested_at)::DATE AS load_month, @date_value(order_date) AS ordered_on,
        (ingested_at::DATE - ordered_on)::INTEGER AS days
    FROM raw_transactions
    WHERE ordered_on IS NOT NULL
)
SELECT load_month, count(*) AS n_rows,
    list(days ORDER BY days)[ceil(count(*) * 0.50)::BIGINT] AS median_lag,
    list(days ORDER BY days)[ceil(count(*) * 0.95)::BIGINT] AS p95_lag,
    max(days) AS max_lag,
    count(*) FILTER (ordered_on < load_month) AS n_earlier_month
FROM lags
GROUP BY load_month
