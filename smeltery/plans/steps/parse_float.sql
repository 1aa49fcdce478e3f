SELECT trans_id, amount, @number_value(amount) AS parsed FROM raw_transactions
