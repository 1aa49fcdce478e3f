-- uses: ranked_sales
SELECT * EXCLUDE (transaction_id, sale_no) FROM ranked_sales WHERE sale_no = 1
