SELECT trans_id,
    ifnull(@non_blank(order_id), 'UNKNOWN_Order') AS order_id,
    ifnull(@non_blank(customer_id), 'UNKNOWN_CUSTID') AS customer_id,
    ifnull(@non_blank(full_name), 'UNKNOWN_NAME') AS full_name,
    ifnull(@non_blank(email), 'ivalid_email') AS email,
    ifnull(@non_blank(sku), 'UNKNOWN_SKU') AS sku,
    ifnull(@non_blank(description), 'no description') AS description
FROM raw_transactions
