-- uses: clicks
WITH days AS (
    SELECT listing_id, asking_price, (created_at AT TIME ZONE 'UTC')::DATE AS created,
           unnest(generate_series(
               created, least((closed_at AT TIME ZONE 'UTC')::DATE, DATE '2024-09-14'),
               INTERVAL 1 DAY
           ))::DATE AS day
    FROM listings
    WHERE site = 'CLASSIFIED'
)
SELECT d.listing_id, day AS snapshot_date, (day - created)::INT AS age_days, asking_price,
       count(*) FILTER (kind = 'VIEW') AS view_count,
       count(*) FILTER (kind IN ('CHAT', 'CHAT_START', 'PHN_REVEAL', 'OFFER_MADE', 'OFFER_ACC'))
           AS contact_count,
       (sum(contact_count) OVER (PARTITION BY d.listing_id ORDER BY day))::BIGINT
           AS contacts_to_date
FROM days d
LEFT JOIN clicks e ON site = 'CLASSIFIED' AND e.listing_id = d.listing_id AND ts::DATE = day
GROUP BY d.listing_id, day, created, asking_price
