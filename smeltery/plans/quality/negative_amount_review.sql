-- uses: silver_transactions, silver_payments
WITH evidence AS (
    SELECT order_id, currency, abs(@cents(amount)) AS cents,
        CASE WHEN status = 'Refunded' THEN 1 WHEN status = 'Settled' AND amount > 0 THEN 3 END AS kind
    FROM silver_payments
    UNION ALL
    SELECT order_id, currency, @cents(amount), 2 FROM silver_transactions WHERE amount > 0
)
SELECT transaction_id, order_id, order_date, customer_id, currency, amount,
    coalesce(['refunded', 'reverses_sale', 'sign_error'][(
        SELECT min(kind) FROM evidence e
        WHERE e.order_id = t.order_id AND e.order_id <> 'UNKNOWN_Order' AND e.currency = t.currency
            AND e.cents = -@cents(t.amount)
    )], 'unexplained') AS explanation
FROM silver_transactions t
WHERE amount < 0
