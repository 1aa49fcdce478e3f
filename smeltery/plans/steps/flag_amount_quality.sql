-- uses: sales_records
SELECT trans_id, amount,
    CASE amount > 0 WHEN true THEN 'OK' WHEN false THEN 'WARNING: Zero or Negative Value'
        ELSE 'ERROR: Missing Revenue' END AS amount_quality_status
FROM sales_records
