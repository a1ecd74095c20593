-- uses: listing_words, current_products
WITH offers AS (SELECT * FROM listing_words WHERE site = 'MARKETPLACE'),
best AS (
    SELECT listing_id, p.sku, len(list_intersect(o.words, p.words)) / len(p.words) AS overlap
    FROM offers o JOIN current_products p ON list_has_any(o.words, p.words)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY overlap DESC, p.sku) = 1
),
contradicted AS (
    SELECT listing_id, product_name
    FROM offers o JOIN current_products p USING (sku)
    WHERE len(o.words) > 0 AND len(p.words) > 0 AND NOT list_has_any(o.words, p.words)
)
SELECT listing_id, o.sku AS claimed_sku, best.sku AS best_sku, overlap AS best_overlap,
       coalesce(product_name, o.title) AS title,
       if(product_name IS NULL, NULL, 'SKU_MAPPED_TO_DIFFERENT_PRODUCTS') AS anomaly_reason_code,
       if(product_name IS NULL, NULL, 'APPLIED_CANONICAL_PRODUCT') AS resolution_method
FROM offers o
LEFT JOIN best USING (listing_id)
LEFT JOIN contradicted USING (listing_id)
