-- uses: silver_transactions
SELECT date_trunc('month', order_date)::DATE AS order_month, currency, amount_quality_status,
    starts_with(transaction_id, 'TEMP-') AS is_unlinked, count(*) AS n_transactions,
    sum(@cents(amount)) AS total_amount
FROM silver_transactions
GROUP BY ALL
