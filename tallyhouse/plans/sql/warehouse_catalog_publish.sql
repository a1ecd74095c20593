-- uses: gold_star_schema_build, publish_kpi_marts, silver_customer_master, silver_payments
-- uses: fact_refund, fact_delivery, fact_listing_daily_snapshot
SELECT gold_table AS object_name, table_kind AS object_kind, row_count
FROM gold_star_schema_build WHERE gold_table <> 'dim_lookups'
UNION ALL
SELECT name, 'DIMENSION', (SELECT count(*) FROM dim_lookups WHERE dimension_name = name)
FROM unnest([
    'dim_store', 'dim_warehouse', 'dim_promotion', 'dim_channel', 'dim_payment_method',
    'dim_delivery_method', 'dim_listing_condition', 'dim_return_reason', 'dim_step',
    'dim_seller_risk_tier', 'dim_movement_type'
]) names(name)
UNION ALL
SELECT 'dim_master_customer', 'DIMENSION', count(DISTINCT master_id) FROM silver_customer_master
UNION ALL SELECT 'bridge_account_master', 'BRIDGE', count(*) FROM silver_customer_master
UNION ALL SELECT 'fact_refund', 'FACT', count(*) FROM fact_refund
UNION ALL SELECT 'fact_delivery', 'FACT', count(*) FROM fact_delivery
UNION ALL SELECT 'fact_listing_daily_snapshot', 'FACT', count(*) FROM fact_listing_daily_snapshot
UNION ALL SELECT 'fact_ec_order', 'FACT', count(*) FROM ec_orders
UNION ALL SELECT 'fact_pos_transaction', 'FACT', count(*) FROM pos_transactions
UNION ALL SELECT 'fact_payment', 'FACT', count(*) FROM silver_payments
UNION ALL SELECT view_name, 'VIEW', row_count FROM publish_kpi_marts
