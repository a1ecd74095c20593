-- uses: silver_listing_events
SELECT worth::DECIMAL(28, 2) AS gmv_point, (worth * 0.65)::DECIMAL(28, 2) AS gmv_lower,
       (worth * 1.35)::DECIMAL(28, 2) AS gmv_upper, fresh::DECIMAL(28, 2) AS gmv_point_excl_relists,
       false AS is_confirmed_transaction, 'ESTIMATED' AS metric_certainty_level
FROM (
    SELECT coalesce(sum(estimated_value), 0) AS worth,
           coalesce(sum(estimated_value) FILTER (original_listing_id IS NULL), 0) AS fresh
    FROM silver_listing_events JOIN silver_classified_listings USING (listing_id)
)
