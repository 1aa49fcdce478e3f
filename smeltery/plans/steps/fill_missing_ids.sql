SELECT trans_id, order_id,
    coalesce(@non_blank(trans_id), 'TEMP-' || ifnull(order_id, 'UNK') || '-' || row_number() OVER ()) AS transaction_id
FROM raw_transactions
