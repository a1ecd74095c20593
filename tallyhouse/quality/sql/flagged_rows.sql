-- Each reason code on each row of the governed tables, and whether a person still has to act.
-- uses: silver_ec_orders, silver_pos_transactions, silver_payments, silver_listing_events
-- uses: silver_warehouse_inventory, silver_store_inventory, silver_return_receipts
-- uses: silver_product_master, silver_shipments, silver_reviews, silver_support_cases
-- uses: campaign_attribution, fact_refund, fact_inventory_transaction, match_listing_titles
-- uses: silver_customer_master, fact_order_fulfilment, silver_seller_trust, listing_fraud_rings
SELECT unnest(string_split(reasons, ',')) AS anomaly_name, is_open
FROM (
    SELECT anomaly_reason_code AS reasons, false AS is_open FROM silver_ec_orders
    UNION ALL SELECT anomaly_reason_code, false FROM silver_pos_transactions
    UNION ALL SELECT anomaly_reason_code, false FROM silver_payments
    UNION ALL SELECT anomaly_reason_code, false FROM silver_listing_events
    UNION ALL SELECT anomaly_reason_code, false FROM silver_classified_listings
    UNION ALL SELECT anomaly_reason_code, false FROM silver_warehouse_inventory
    UNION ALL SELECT anomaly_reason_code, false FROM silver_store_inventory
    UNION ALL SELECT anomaly_reason_code, false FROM silver_return_receipts
    UNION ALL SELECT anomaly_reason_code, false FROM silver_product_master
    UNION ALL SELECT anomaly_reason_code, false FROM silver_reviews
    UNION ALL SELECT anomaly_reason_code, false FROM silver_support_cases
    UNION ALL SELECT anomaly_reason_code, false FROM silver_customer_master
    UNION ALL SELECT anomaly_reason_code, false FROM silver_seller_trust
    UNION ALL SELECT anomaly_reason_code, false FROM fact_refund
    UNION ALL SELECT anomaly_reason_code, false FROM fact_inventory_transaction
    UNION ALL SELECT anomaly_reason_code, false FROM fact_order_fulfilment
    UNION ALL SELECT 'COORDINATED_FAKE_LISTING_RING', false FROM listing_fraud_rings
    UNION ALL SELECT anomaly_reason_code, resolution_method = 'ESCALATED_MANUAL_REVIEW'
    FROM silver_shipments
    UNION ALL SELECT anomaly_reason_code, b_classification = 'UNATTRIBUTED'
    FROM campaign_attribution
    UNION ALL SELECT anomaly_reason_code, b_classification = 'MANUAL_REVIEW'
    FROM match_listing_titles
)
