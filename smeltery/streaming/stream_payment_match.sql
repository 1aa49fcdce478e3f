SELECT p.order_id, trim(t.trans_id, ' ') AS transaction_id, p.payment_id,
    min(greatest(t.ingested_at, p.ingested_at)) AS matched_at
FROM raw_transactions t JOIN raw_payments p ON p.order_id = @non_blank(t.order_id)
WHERE trim(t.trans_id, ' ') <> '' AND p.payment_id IS NOT NULL
    AND p.ingested_at BETWEEN t.ingested_at - INTERVAL 720 HOURS AND t.ingested_at + INTERVAL 720 HOURS
GROUP BY ALL
