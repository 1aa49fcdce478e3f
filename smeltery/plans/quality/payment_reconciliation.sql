-- uses: silver_transactions, silver_payments
WITH sales AS (
    SELECT order_id, currency, count(*) AS n, sum(@cents(amount)) AS total
    FROM silver_transactions
    WHERE order_id <> 'UNKNOWN_Order'
    GROUP BY ALL
), booked AS (
    SELECT order_id, currency, count(*) AS n, sum(@cents(amount)) AS total
    FROM (SELECT DISTINCT * FROM silver_payments)
    WHERE order_id IS NOT NULL AND status IN ('Settled', 'Refunded')
    GROUP BY ALL
)
SELECT ifnull(s.order_id, b.order_id) AS order_id, ifnull(s.currency, b.currency) AS currency,
    ifnull(s.n, 0) AS n_sales, ifnull(b.n, 0) AS n_payments, ifnull(s.total, 0) AS sold, ifnull(b.total, 0) AS paid,
    CASE
        WHEN n_sales = 0 THEN 'no_sale'
        WHEN n_payments = 0 THEN 'no_payment'
        WHEN paid = sold THEN 'matched'
        WHEN paid < sold THEN 'underpaid'
        ELSE 'overpaid'
    END AS verdict
FROM sales s FULL JOIN booked b ON s.order_id = b.order_id AND s.currency IS NOT DISTINCT FROM b.currency
