WITH ads AS (SELECT * FROM listings WHERE site = 'CLASSIFIED')
SELECT listing_id, seller_id, status_code, asking_price, relist_count,
       original AS original_listing_id, if(original IS NULL, NULL, 'LOW') AS reliability,
       nullif(concat_ws(',', if(original IS NULL, NULL, 'LISTING_SOLD_THEN_RELISTED'),
                        if(sellers > 1, 'COORDINATED_FAKE_LISTING_RING', NULL)), '')
           AS anomaly_reason_code,
       nullif(concat_ws(',', if(original IS NULL, NULL, 'LINKED_RELISTING_EXCLUDED'),
                        if(sellers > 1, 'FLAGGED_FRAUD_RING', NULL)), '') AS resolution_method
FROM (
    SELECT *,
           (SELECT count(DISTINCT seller_id) FROM ads WHERE image_hash = a.image_hash) AS sellers,
           (SELECT first(listing_id ORDER BY created_at DESC, listing_id DESC)
            FROM ads
            WHERE a.status_code = 'ACTIVE' AND status_code IN ('SOLD', 'EXPIRED')
              AND seller_id = a.seller_id AND image_hash = a.image_hash
              AND created_at < a.created_at) AS original
    FROM ads a
)
