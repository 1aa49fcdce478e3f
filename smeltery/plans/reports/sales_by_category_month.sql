-- uses: gold_fact_sales
WITH months AS (
    SELECT category, currency, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_sales,
        sum(@cents(amount)) AS total_amount
    FROM gold_fact_sales
    WHERE order_date <> DATE '1900-01-01'
    GROUP BY ALL
)
SELECT m.*, m.total_amount - previous.total_amount AS month_change,
    sum(ifnull(m.total_amount, 0)) OVER (PARTITION BY m.category, m.currency ORDER BY m.order_month) AS running_amount
FROM months m
LEFT JOIN months previous
    ON previous.category IS NOT DISTINCT FROM m.category
    AND previous.currency IS NOT DISTINCT FROM m.currency
    AND previous.order_month + INTERVAL 1 MONTH = m.order_month
