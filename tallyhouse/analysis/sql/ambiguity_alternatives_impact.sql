-- uses: campaign_attribution, fact_refund, fact_inventory_transaction, match_listing_titles
-- uses: silver_customer_master, kpi_estimated_classified_gmv, delivered_orders, silver_seller_trust
WITH RECURSIVE loosely_reached(account_id, other) AS (
    SELECT account_id, account_id FROM current_accounts
    UNION
    SELECT r.account_id, partner
    FROM loosely_reached r JOIN account_pairs p ON p.account_id = r.other AND score >= 0.7
), even_risks AS (
    SELECT seller_id, sum(least(greatest(part / whole, 0), 1)) / 8 AS risk
    FROM seller_signals WHERE whole > 0 GROUP BY seller_id
), readings(anomaly_code, chosen, alternative) AS (
    SELECT 'B1', sum(confirmed_subtotal), 0
    FROM campaign_attribution WHERE b_classification = 'ATTRIBUTED'
    UNION ALL SELECT 'B2', 0, sum(refund_amount) FROM fact_refund WHERE b_classification IS NOT NULL
    UNION ALL SELECT 'B3', -sum(quantity_delta) FILTER (movement_type = 'DMG')::BIGINT,
                     -sum(quantity_delta)::BIGINT
    FROM fact_inventory_transaction WHERE movement_type = 'DMG' OR b_classification IS NOT NULL
    UNION ALL SELECT 'B4', count(*) FILTER (b_classification = 'MATCHED'), count(score)
    FROM match_listing_titles
    UNION ALL SELECT 'B5', count(DISTINCT master_id), (
        SELECT count(DISTINCT smallest)
        FROM (SELECT min(other) AS smallest FROM loosely_reached GROUP BY account_id)
    )
    FROM silver_customer_master
    UNION ALL SELECT 'B6', gmv_point, (
        SELECT sum(asking_price) FROM clicks JOIN listings USING (listing_id, site)
        WHERE site = 'CLASSIFIED' AND kind = 'SELLER_SOLD'
    )
    FROM kpi_estimated_classified_gmv
    UNION ALL SELECT 'B7', count(*), count(*) FILTER (collection_scans > 0)
    FROM delivered_orders WHERE delivery_method = 'BOPIS' AND status = 'DELIVERED'
    UNION ALL SELECT 'B8', count(anomaly_reason_code),
                     count(*) FILTER (is_flagged OR round(1 - risk, 6) < 0.65)
    FROM silver_seller_trust
    JOIN dim_seller_upsert USING (seller_id)
    LEFT JOIN even_risks USING (seller_id)
)
SELECT anomaly_code, coalesce(chosen, 0)::DECIMAL(28, 2) AS chosen_value,
       coalesce(alternative, 0)::DECIMAL(28, 2) AS alternative_value,
       (alternative_value - chosen_value)::DECIMAL(28, 2) AS difference
FROM readings
