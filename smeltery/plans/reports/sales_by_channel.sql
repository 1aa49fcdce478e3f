-- uses: gold_fact_sales
SELECT channel, currency, count(*) AS n_sales, sum(@cents(amount)) AS total_amount FROM gold_fact_sales GROUP BY ALL
