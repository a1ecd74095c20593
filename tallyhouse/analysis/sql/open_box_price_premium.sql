-- uses: match_listing_titles
WITH comparables AS (
    SELECT p.sku, asking_price::DOUBLE / list_price::DOUBLE AS share
    FROM match_listing_titles m
    JOIN listings USING (listing_id)
    JOIN current_products p ON p.sku = m.sku
    WHERE b_classification = 'MATCHED' AND condition_code = 'OPEN_BOX'
      AND asking_price > 0 AND list_price > 0
)
SELECT return_id, sku, restocked_qty AS shelved_qty, list_price AS new_price,
       coalesce(ads, 0) AS comparable_count, coalesce(own_median, overall_median) AS open_box_share,
       shelved_qty * new_price::DOUBLE * (1 - open_box_share) AS price_premium,
       'ESTIMATED' AS metric_certainty_level
FROM rr_returns
LEFT JOIN current_products USING (sku)
LEFT JOIN (SELECT sku, count(*) AS ads, median(share) AS own_median FROM comparables GROUP BY sku)
    USING (sku)
CROSS JOIN (SELECT median(share) AS overall_median FROM comparables)
WHERE condition_on_receipt = 'OPENED' AND restocked_as_condition = 'NEW'
