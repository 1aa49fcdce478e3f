-- uses: silver_transactions, silver_products
SELECT sku, currency, count(*) FILTER (charged < listed) AS n_below, count(*) FILTER (charged = listed) AS n_equal,
    count(*) FILTER (charged > listed) AS n_above, count(*) FILTER (listed IS NULL) AS n_unlisted
FROM (
    SELECT t.sku, t.currency, @cents(t.unit_price) AS charged, (
        SELECT first(@cents(p.unit_price) ORDER BY p.ingested_at DESC, p.unit_price)
        FROM silver_products p
        WHERE p.sku = t.sku AND p.currency = t.currency AND isfinite(p.unit_price)
            AND p.ingested_at::DATE <= t.order_date
    ) AS listed
    FROM silver_transactions t
    WHERE t.unit_price IS NOT NULL
)
GROUP BY ALL
