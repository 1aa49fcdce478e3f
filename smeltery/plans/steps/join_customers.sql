-- uses: enriched_sales
SELECT sale_id, customer_id, loyalty_tier, customer_status FROM enriched_sales
