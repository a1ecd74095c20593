-- uses: flagged_rows
SELECT anomaly_code, anomaly_name, anomaly_code[1] AS category, count(is_open) AS total_flagged,
       sum((NOT is_open)::INT)::BIGINT AS successfully_resolved
FROM (VALUES
    ('A1', 'CANCELLED_ORDER_IN_REVENUE'), ('A2', 'PAYMENT_CAPTURED_AFTER_CANCELLATION'),
    ('A3', 'TAX_SHIPPING_INCLUSION_MISMATCH'), ('A4', 'CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE'),
    ('A5', 'ATP_MISMATCH_WEBSITE_VS_WAREHOUSE'), ('A6', 'NEGATIVE_ATP'),
    ('A7', 'RETURNED_STOCK_COUNTED_BEFORE_INSPECTION'), ('A8', 'MISSING_INVENTORY_SNAPSHOT_DAY'),
    ('A9', 'SKU_MAPPED_TO_DIFFERENT_PRODUCTS'), ('A10', 'OPEN_BOX_SOLD_AS_NEW'),
    ('A11', 'PLACEHOLDER_CUSTOMER_ID_COLLISION'), ('A12', 'LISTING_SOLD_THEN_RELISTED'),
    ('A13', 'COORDINATED_FAKE_LISTING_RING'), ('A14', 'DELIVERED_BEFORE_SHIPPED'),
    ('A15', 'REVIEW_BEFORE_DELIVERY'), ('A16', 'DUPLICATE_COMPLAINT_CASE'),
    ('B1', 'CAMPAIGN_ATTRIBUTION_AMBIGUOUS'), ('B2', 'PARTIAL_REFUND_PERIOD_AMBIGUOUS'),
    ('B3', 'INVENTORY_MOVEMENT_NO_ORDER_REF'), ('B4', 'CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS'),
    ('B5', 'CROSS_CHANNEL_IDENTITY_AMBIGUOUS'), ('B6', 'ESTIMATED_GMV_MODEL_AMBIGUOUS'),
    ('B7', 'BOPIS_PICKUP_CONFIRMATION_MISSING'), ('B8', 'SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS')
) known(anomaly_code, anomaly_name)
LEFT JOIN flagged_rows USING (anomaly_name)
GROUP BY anomaly_code, anomaly_name
