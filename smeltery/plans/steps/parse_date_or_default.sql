SELECT trans_id, order_date, coalesce(@date_value(order_date), DATE '1900-01-01') AS parsed FROM raw_transactions
