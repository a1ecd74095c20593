-- uses: shop_sessions
SELECT session_id, started_ts, sha256(started_ts::DATE::TEXT) AS date_key,
       visitor_id, customer_id, utm_campaign, device_type,
       (epoch_us(ended_ts) - epoch_us(started_ts)) // 1000000 AS duration_seconds, page_count,
       purchases > 0 AS has_purchase, carts > 0 AND purchases = 0 AS cart_abandoned,
       'CONFIRMED' AS metric_certainty_level
FROM shop_sessions
