-- uses: web_orders, shop_sessions
SELECT order_id, s.session_id AS bridged_session_id, utm_campaign,
       (epoch_us(placed_ts) - epoch_us(started_ts)) // 1000000 AS lag_seconds
FROM web_orders o
LEFT JOIN shop_sessions s
    ON s.visitor_id = o.visitor_id AND started_ts BETWEEN placed_ts - INTERVAL 2 HOUR AND placed_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_ts DESC, s.session_id DESC) = 1
