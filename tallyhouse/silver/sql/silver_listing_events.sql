-- uses: clicks, silver_classified_listings
SELECT event_id, e.listing_id, event_type_code, ts AS event_ts,
       if(l.listing_id IS NULL, NULL, weight * coalesce(asking_price, 0))::DECIMAL(20, 4)
           AS estimated_value,
       nullif(concat_ws(',', if(kind = 'SELLER_SOLD', 'CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE', NULL),
                        l.anomaly_reason_code,
                        if(weight > 0, 'ESTIMATED_GMV_MODEL_AMBIGUOUS', NULL)), '')
           AS anomaly_reason_code,
       if(weight > 0, 'ESTIMATED', 'CONFIRMED') AS metric_certainty_level
FROM clicks e
LEFT JOIN silver_classified_listings l ON l.listing_id = e.listing_id
LEFT JOIN (
    VALUES ('SELLER_SOLD', 0.60), ('OFFER_ACC', 0.30), ('PHN_REVEAL', 0.15), ('CHAT_START', 0.08)
) signals(kind, weight) USING (kind)
WHERE site = 'CLASSIFIED'
