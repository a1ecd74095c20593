-- uses: clicks, silver_classified_listings
WITH sellers AS (
    SELECT * FROM account_records WHERE source_system IN ('TS', 'NL')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, record_id DESC) = 1
), reactions AS (
    SELECT listing_id,
           count(*) FILTER (kind IN ('CHAT', 'CHAT_START', 'PHN_REVEAL', 'OFFER_MADE', 'OFFER_ACC'))
               AS contacts,
           count(*) FILTER (kind = 'REPORTED') + 2 * count(*) FILTER (kind = 'MODERATED')
               AS objections
    FROM clicks
    WHERE site = 'CLASSIFIED'
    GROUP BY listing_id
)
SELECT listing_id,
       CASE WHEN anomaly_reason_code LIKE '%RING' THEN 0 WHEN reliability = 'LOW' THEN 0.25
            WHEN l.relist_count > 0 THEN 0.75 ELSE 1 END::DOUBLE AS originality,
       CASE WHEN account_id IS NULL OR is_flagged THEN 0
            WHEN trim(concat(email, phone, email_hash, phone_hash), ' ') <> '' THEN 1
            ELSE 0.5 END::DOUBLE AS seller_standing,
       (if(l.asking_price > 0, 1, 0)
        + len([1 FOR text IN [title, description, condition_code, image_hash]
               IF trim(text, ' ') <> ''])) / 5 AS completeness,
       least(coalesce(contacts, 0) / 3, 1) AS engagement,
       1 / (1 + coalesce(objections, 0)) AS clean_record,
       round(0.30 * originality + 0.25 * seller_standing + 0.15 * completeness
             + 0.15 * engagement + 0.15 * clean_record, 6) AS confidence,
       'ESTIMATED' AS metric_certainty_level
FROM listings l
JOIN silver_classified_listings USING (listing_id)
LEFT JOIN reactions USING (listing_id)
LEFT JOIN sellers ON account_id = l.seller_id
