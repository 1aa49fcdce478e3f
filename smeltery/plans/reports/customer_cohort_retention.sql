-- uses: silver_transactions
WITH purchases AS (
    SELECT customer_id, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM silver_transactions
    WHERE customer_id <> 'UNKNOWN_CUSTID' AND order_date <> DATE '1900-01-01'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_buyers, count(DISTINCT customer_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
