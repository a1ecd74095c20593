-- uses: silver_reviews, order_links
SELECT review_id, r.order_id, r.sku, review_ts, review_ts::DATE AS review_date,
       sha256(review_date::TEXT) AS date_key, sha256(r.sku) AS product_key,
       sha256(f.customer_id) AS customer_key, seller_key, channel_key, r.stars,
       days_post_delivery, r.is_verified_purchase, anomaly_reason_code, resolution_method,
       'CONFIRMED' AS metric_certainty_level
FROM silver_reviews r
JOIN customer_feedback f ON feedback_id = review_id
LEFT JOIN order_links o ON o.order_id = r.order_id
