-- uses: silver_classified_listings, clicks
SELECT count(*) AS total_listings, count(*) FILTER (status_code = 'ACTIVE') AS active_listings,
       (SELECT count(*) FROM clicks WHERE site = 'CLASSIFIED'
        AND kind IN ('CHAT', 'PHN_REVEAL', 'OFFER_ACC', 'OFFER_MADE')) AS contact_numerator,
       count(*) FILTER (original_listing_id IS NOT NULL OR relist_count > 0) AS relisted_numerator,
       count(*) FILTER (anomaly_reason_code IS NULL) AS deduplicated_listings,
       count(*) FILTER (anomaly_reason_code LIKE '%RING') AS corroborated_numerator,
       count(anomaly_reason_code) AS flagged_denominator,
       'INFERRED' AS corroboration_certainty, 'CONFIRMED' AS metric_certainty_level
FROM silver_classified_listings
