WITH RECURSIVE ads AS (SELECT * FROM listings WHERE site = 'CLASSIFIED'),
pairs AS (
    SELECT a.seller_id, b.seller_id AS partner, a.listing_id,
           abs(epoch_us(a.created_at) - epoch_us(b.created_at)) // 1000000 AS seconds
    FROM ads a JOIN ads b ON a.image_hash = b.image_hash AND a.seller_id <> b.seller_id
),
reached(seller_id, other) AS (
    SELECT seller_id, seller_id FROM pairs
    UNION
    SELECT r.seller_id, p.partner FROM reached r JOIN pairs p ON p.seller_id = r.other
)
SELECT seller_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_sellers,
       count(DISTINCT listing_id) AS shared_listings, min(seconds) AS closest_seconds
FROM pairs
JOIN (SELECT seller_id, min(other) AS ring_id FROM reached GROUP BY 1) USING (seller_id)
GROUP BY seller_id, ring_id
