SELECT * REPLACE (
    try_cast(abs(@whole_value(quantity)) AS BIGINT) AS quantity,
    abs(@number_value(unit_price)) AS unit_price,
    @number_value(amount) AS amount
), 'raw' AS source_format
FROM raw_transactions
