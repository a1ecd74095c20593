-- uses: kpi_revenue_by_channel_phase, kpi_margin_by_channel, silver_warehouse_inventory
-- uses: kpi_stockout_and_oversell, kpi_seller_risk_distribution
SELECT 'vw_' || unnest(names) AS view_name, metric_certainty_level, is_confirmed_transaction,
       row_count
FROM (
    SELECT ['gsv', 'ncr'], 'CONFIRMED', true, count(*)
    FROM kpi_revenue_by_channel_phase WHERE channel <> 'ALL'
    UNION ALL SELECT ['confirmed_gmv'], 'CONFIRMED', true, count(*)
    FROM kpi_revenue_by_channel_phase WHERE channel = 'ALL'
    UNION ALL SELECT ['gross_margin_by_channel'], 'CONFIRMED', true, count(*)
    FROM kpi_margin_by_channel WHERE channel <> 'ALL'
    UNION ALL SELECT ['net_margin_after_fulfilment'], 'CONFIRMED', true, count(*)
    FROM kpi_margin_by_channel WHERE channel = 'ALL'
    UNION ALL SELECT ['revenue_leakage'], 'CONFIRMED', true, 2
    UNION ALL SELECT ['campaign_incremental_revenue'], 'CONFIRMED', true, 1
    UNION ALL SELECT ['estimated_classified_gmv'], 'ESTIMATED', false, 1
    UNION ALL SELECT ['atp_sku_loc_date'], 'CONFIRMED', NULL, count(*)
    FROM silver_warehouse_inventory
    UNION ALL SELECT ['stockout_rate', 'oversell_count'], 'CONFIRMED', NULL, count(*)
    FROM kpi_stockout_and_oversell
    UNION ALL SELECT ['seller_risk_score_distribution'], 'CONFIRMED', NULL, count(*)
    FROM kpi_seller_risk_distribution
    UNION ALL SELECT [
        'inventory_accuracy_rate', 'return_to_restock_cycle_time', 'cart_abandonment_rate',
        'checkout_conversion_rate', 'bopis_pickup_readiness_time', 'boris_count',
        'on_time_delivery_rate', 'payment_failure_rate', 'active_listing_count',
        'listing_contact_rate', 'relisting_rate', 'duplicate_listing_inflation_factor'
    ], 'CONFIRMED', NULL, 1
    UNION ALL SELECT [
        'open_box_conversion_rate', 'browse_online_buy_in_store_rate',
        'browse_online_contact_classified_rate', 'validated_report_rate'
    ], 'INFERRED', NULL, 1
) published(names, metric_certainty_level, is_confirmed_transaction, row_count)
