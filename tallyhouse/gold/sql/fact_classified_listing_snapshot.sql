-- uses: silver_classified_listings, listing_links
SELECT listing_id, s.seller_id, (created_at AT TIME ZONE 'UTC')::DATE AS created_date,
       sha256(created_date::TEXT) AS date_key, sha256(s.seller_id) AS seller_key,
       sha256(condition_code) AS listing_condition_key, product_key, seller_risk_tier_key,
       seller_customer_key AS customer_key, s.status_code, s.asking_price,
       s.relist_count, original_listing_id, reliability,
       anomaly_reason_code IS NOT NULL AS anomaly_flag, anomaly_reason_code, resolution_method,
       'CONFIRMED' AS metric_certainty_level
FROM silver_classified_listings s
JOIN listings USING (listing_id)
JOIN listing_links USING (listing_id)
