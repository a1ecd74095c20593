-- uses: web_orders, shop_sessions
SELECT order_id, s.session_id AS attributed_session_id,
       if(s.session_id IS NULL, 'UNATTRIBUTED', 'ATTRIBUTED') AS b_classification,
       if(s.session_id IS NULL, NULL, 0.85::DOUBLE) AS confidence,
       if(status = 'CANCELLED', 0, subtotal_excl_tax) AS confirmed_subtotal,
       'CAMPAIGN_ATTRIBUTION_AMBIGUOUS' AS anomaly_reason_code,
       if(s.session_id IS NULL, 'CONFIRMED', 'INFERRED') AS metric_certainty_level
FROM web_orders o
LEFT JOIN shop_sessions s
    ON s.visitor_id = o.visitor_id AND utm_campaign = 'BTS2024'
    AND started_ts BETWEEN placed_ts - INTERVAL 2 HOUR AND placed_ts
WHERE promo IS NULL AND order_date BETWEEN '2024-08-08' AND '2024-08-28'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_ts DESC, s.session_id DESC) = 1
