-- uses: ranked_sales, union_customers
SELECT loyalty_tier, currency, count(*) AS n_sales, sum(@cents(amount)) AS total_amount
FROM (
    SELECT currency, amount, (
        SELECT first(c.loyalty_tier ORDER BY c.ingested_at DESC, c.loyalty_tier)
        FROM union_customers c
        WHERE c.customer_id = s.customer_id AND c.loyalty_tier IS NOT NULL AND c.ingested_at::DATE <= s.order_date
    ) AS loyalty_tier
    FROM ranked_sales s
    WHERE sale_no = 1
)
GROUP BY ALL
