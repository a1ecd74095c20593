-- uses: listing_words, current_products
WITH ads AS (SELECT * FROM listing_words WHERE site = 'CLASSIFIED'),
best AS (
    SELECT listing_id, sku, 1 - levenshtein(ad, name) / greatest(length(ad), length(name)) AS score
    FROM (
        -- This levenshtein counts bytes, so each wide character first becomes an unused ASCII one.
        SELECT listing_id, p.sku,
               array_to_string(a.words, ' ') AS ad_form, array_to_string(p.words, ' ') AS name_form,
               coalesce(array_to_string(
                   list_distinct(regexp_extract_all(ad_form || name_form, '[^ -~]')), ''), '')
                       AS wide,
               translate(ad_form, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:;<=>?@') AS ad,
               translate(name_form, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:;<=>?@') AS name
        FROM ads a JOIN current_products p ON list_has_any(a.words, p.words)
    )
    WHERE score >= 0.65
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY score DESC, sku) = 1
)
SELECT listing_id, best.sku, score,
       CASE WHEN score >= 0.75 THEN 'MATCHED' WHEN score >= 0.65 THEN 'MANUAL_REVIEW'
            ELSE 'UNMATCHED' END AS b_classification,
       if(score IS NULL, NULL, 'CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS') AS anomaly_reason_code
FROM ads
LEFT JOIN best USING (listing_id)
