-- uses: web_lines
SELECT order_id, line_id, order_date, sha256(order_date::TEXT) AS date_key,
       sha256(sku) AS product_key, sha256(promo) AS promotion_key, sha256(buyer) AS customer_key,
       status AS order_status, line.quantity AS quantity, gross AS line_subtotal_excl_tax,
       net AS confirmed_revenue_excl_tax, 'CONFIRMED' AS metric_certainty_level
FROM web_lines
