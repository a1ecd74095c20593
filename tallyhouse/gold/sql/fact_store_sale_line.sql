-- uses: store_lines
SELECT txn_id, line_id, sale_date, sha256(sale_date::TEXT) AS date_key,
       sha256(store_id) AS store_key, sha256(sku) AS product_key,
       sha256(customer_id) AS customer_key,
       line.quantity AS quantity, gross AS gross_amount, discount AS discount_amount,
       net AS net_amount,
       (line.quantity * (
           SELECT first(standard_cost ORDER BY changed_at DESC, change_id DESC) FROM pc_products
           WHERE sku = l.sku AND changed_at AT TIME ZONE 'UTC' <= txn_ts
       ))::DECIMAL(18, 2) AS cogs_amount,
       'CONFIRMED' AS metric_certainty_level
FROM store_lines l
