-- uses: enriched_sales
SELECT sale_id, order_id, order_status, channel FROM enriched_sales
