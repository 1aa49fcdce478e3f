-- uses: sales_records
SELECT ingested_at::DATE AS load_date, count(*) AS n_rows,
    count(*) - count(@non_blank(trans_id)) AS n_missing_id,
    count(*) - count(@date_value(order_date)) AS n_bad_date,
    count(*) - count(amount) AS n_missing_amount,
    count(*) FILTER (amount <= 0) AS n_not_positive
FROM sales_records
GROUP BY ALL
