-- uses: revenue_waterfall, anomaly_impact, kpi_estimated_classified_gmv, kpi_classified_health
-- uses: kpi_stockout_and_oversell, kpi_inventory_accuracy, kpi_cart_and_checkout, kpi_fulfilment
-- uses: bopis_pickup_sla, kpi_returns, silver_support_cases
WITH money AS (
    SELECT (SELECT amount FROM revenue_waterfall WHERE step_no = 4) AS ncr,
           (SELECT amount FROM revenue_waterfall WHERE step_no = 2) AS cancelled,
           (SELECT value_before FROM anomaly_impact WHERE anomaly_code = 'A4') AS declared
), claims(team, metric, raw, corrected, denominator) AS (
    SELECT 'SALES', 'REVENUE', ncr + cancelled + declared, ncr, NULL FROM money
    UNION ALL SELECT 'FINANCE', 'NCR', ncr, ncr, NULL FROM money
    UNION ALL SELECT 'MARKETPLACE', 'CLASSIFIED_GMV', declared, gmv_point, NULL
    FROM money, kpi_estimated_classified_gmv
    UNION ALL SELECT 'MARKETPLACE', 'LISTINGS', total_listings, deduplicated_listings, NULL
    FROM kpi_classified_health
    UNION ALL SELECT 'INVENTORY', 'STOCKOUTS', (
        SELECT count(DISTINCT (node_id, sku, snapshot_date)) FROM inventory_snapshots
        WHERE node_type = 'WAREHOUSE' AND atp_qty = 0
    ), sum(stockout_numerator)::BIGINT, coalesce(sum(sku_day_denominator), 0)
    FROM kpi_stockout_and_oversell
    UNION ALL SELECT 'INVENTORY', 'ACCURACY', accurate_numerator, accurate_numerator,
                     snapshot_denominator
    FROM kpi_inventory_accuracy
    UNION ALL SELECT 'ECOMMERCE', 'ABANDONMENT', abandoned_numerator, abandoned_numerator,
                     cart_sessions_denominator
    FROM kpi_cart_and_checkout
    UNION ALL SELECT 'ECOMMERCE', 'PAYMENT_FAILURE', failed_numerator, failed_numerator,
                     attempts_denominator
    FROM kpi_fulfilment
    UNION ALL SELECT 'ECOMMERCE', 'ON_TIME', (
        SELECT count(*) FROM delivered_orders WHERE stamped_ts <= placed_ts + INTERVAL 120 HOUR
    ), on_time_numerator, delivered_denominator
    FROM kpi_fulfilment
    UNION ALL SELECT 'STORE_OPS', 'PICKUPS', sum(fulfilled_orders - unconfirmed_orders)::BIGINT,
                     sum(fulfilled_orders)::BIGINT, NULL
    FROM bopis_pickup_sla
    UNION ALL SELECT 'STORE_OPS', 'BORIS', boris_returns, boris_returns, NULL FROM kpi_returns
    UNION ALL SELECT 'SUPPORT', 'COMPLAINTS', count(*), count(DISTINCT canonical_case_id), NULL
    FROM silver_support_cases
)
SELECT team, metric, coalesce(raw, 0)::DECIMAL(28, 2) AS raw_value,
       coalesce(corrected, 0)::DECIMAL(28, 2) AS corrected_value,
       denominator::BIGINT AS denominator,
       if(metric = 'CLASSIFIED_GMV', 'ESTIMATED', 'CONFIRMED') AS metric_certainty_level
FROM claims
