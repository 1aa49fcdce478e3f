SELECT trans_id, quantity, try_cast(@whole_value(quantity) AS BIGINT) AS parsed FROM raw_transactions
