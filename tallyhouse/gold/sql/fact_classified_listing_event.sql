-- uses: silver_listing_events, listing_links
SELECT event_id, e.listing_id, e.event_type_code, e.event_ts, ts::DATE AS event_date,
       sha256(event_date::TEXT) AS date_key, sha256(seller_id) AS seller_key,
       sha256(customer_id) AS customer_key, sha256(condition_code) AS listing_condition_key,
       sha256('CLASSIFIED') AS channel_key, product_key, seller_risk_tier_key, estimated_value,
       anomaly_reason_code, metric_certainty_level
FROM silver_listing_events e
JOIN clicks USING (event_id)
LEFT JOIN listings l ON l.listing_id = e.listing_id AND l.site = 'CLASSIFIED'
LEFT JOIN listing_links k ON k.listing_id = e.listing_id
