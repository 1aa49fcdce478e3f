-- uses: enriched_sales
SELECT sale_id, sku, product_name, category FROM enriched_sales
