-- uses: delivered_orders, silver_classified_listings, clicks
WITH ads AS (
    SELECT *, created_at AT TIME ZONE 'UTC' AS posted FROM listings WHERE site = 'CLASSIFIED'
), things(seller_id, ts, what) AS (
    SELECT seller_id, placed_ts, unnest([
        'order', if(status = 'CANCELLED', 'cancelled', NULL),
        if(delivered_ts IS NULL, NULL, 'delivered'), if(lifecycle_hours > 120, 'late', NULL)
    ]) FROM delivered_orders
    UNION ALL
    SELECT seller_id, placed_ts, 'complaint' FROM web_orders JOIN customer_feedback USING (order_id)
    WHERE kind = 'CASE' AND is_duplicate_flag IS NOT true
    UNION ALL
    SELECT seller_id, placed_ts, 'return' FROM web_orders JOIN rr_returns USING (order_id)
    UNION ALL
    SELECT ads.seller_id, posted, unnest(['ad', if(anomaly_reason_code IS NULL, NULL, 'duplicate')])
    FROM ads JOIN silver_classified_listings USING (listing_id)
    UNION ALL
    SELECT seller_id, posted, 'event ' || kind FROM ads JOIN clicks USING (site, listing_id)
)
SELECT seller_id, date_trunc('week', ts)::DATE AS week_start,
       count(*) FILTER (what = 'order') AS order_count,
       count(*) FILTER (what = 'cancelled') AS cancelled_count,
       count(*) FILTER (what = 'delivered') AS delivered_count,
       count(*) FILTER (what = 'late') AS late_count,
       count(*) FILTER (what = 'complaint') AS complaint_count,
       count(*) FILTER (what = 'return') AS return_count,
       count(*) FILTER (what = 'ad') AS listing_count,
       count(*) FILTER (what = 'duplicate') AS duplicate_count,
       count(*) FILTER (what = 'event REPORTED') AS report_count,
       count(*) FILTER (what = 'event MODERATED') AS moderation_count,
       count(*) FILTER (what = 'event CHAT_START') AS chat_count,
       count(*) FILTER (what = 'event SELLER_REPLY') AS reply_count
FROM things
WHERE seller_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
