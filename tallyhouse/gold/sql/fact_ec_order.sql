-- uses: silver_ec_orders, campaign_attribution
SELECT order_id, order_date, sha256(order_date::TEXT) AS date_key, sha256(buyer) AS customer_key,
       sha256(seller_id) AS seller_key, sha256(promo) AS promotion_key,
       sha256(delivery_method) AS delivery_method_key, sha256('EC') AS channel_key,
       s.order_status, s.subtotal_excl_tax, tax_amount, s.confirmed_subtotal,
       b_classification AS campaign_attribution, confidence AS attribution_confidence,
       'CONFIRMED' AS metric_certainty_level
FROM silver_ec_orders s
JOIN web_orders USING (order_id)
LEFT JOIN campaign_attribution USING (order_id)
