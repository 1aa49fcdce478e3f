-- uses: drop_control_rows
SELECT * REPLACE (coalesce(@date_value(order_date), DATE '1900-01-01') AS order_date)
FROM drop_control_rows
