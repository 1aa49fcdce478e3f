-- uses: gold_fact_sales
SELECT grouping(channel, order_status, loyalty_tier)::INTEGER AS subtotal_mask, channel, order_status, loyalty_tier,
    currency, count(*) AS n_sales, sum(@cents(amount)) AS total_amount
FROM gold_fact_sales
GROUP BY currency, CUBE (channel, order_status, loyalty_tier)
