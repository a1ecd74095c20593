-- uses: calendar_days, dim_lookups, dim_product_history, dim_customer_history_merge
-- uses: dim_seller_upsert, web_lines, store_lines, fact_inventory_transaction, shop_sessions
-- uses: fact_seller_performance_snapshot, silver_store_inventory, silver_warehouse_inventory
SELECT gold_table, if(gold_table LIKE 'dim%', 'DIMENSION', 'FACT') AS table_kind, row_count,
       row_count AS grain_count
FROM (
    SELECT 'dim_date', count(*) FROM calendar_days
    UNION ALL SELECT 'dim_lookups', count(*) FROM dim_lookups
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product_history
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer_history_merge
    UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller_upsert
    UNION ALL SELECT 'fact_store_sale_line', count(*) FROM store_lines
    UNION ALL SELECT 'fact_ecommerce_order_line', count(*) FROM web_lines
    UNION ALL SELECT 'fact_return_line', count(*) FROM rr_returns
    UNION ALL SELECT 'fact_order_fulfilment', count(*) FROM ec_orders
    UNION ALL SELECT 'fact_inventory_transaction', count(*) FROM fact_inventory_transaction
    UNION ALL SELECT 'fact_web_session', count(*) FROM shop_sessions
    UNION ALL SELECT 'fact_web_page_event', count(*) FROM clicks WHERE site = 'SHOP'
    UNION ALL SELECT 'fact_seller_performance_snapshot', count(*)
    FROM fact_seller_performance_snapshot
    UNION ALL SELECT 'fact_store_inventory_snapshot', count(*) FROM silver_store_inventory
    UNION ALL SELECT 'fact_warehouse_inventory_snapshot', count(*) FROM silver_warehouse_inventory
    UNION ALL SELECT 'fact_classified_listing_event', count(*) FROM clicks WHERE site = 'CLASSIFIED'
    UNION ALL SELECT 'fact_classified_listing_snapshot', count(*) FROM listings
    WHERE site = 'CLASSIFIED'
    UNION ALL SELECT 'fact_customer_review', count(*) FROM customer_feedback WHERE kind = 'REVIEW'
    UNION ALL SELECT 'fact_customer_complaint', count(*) FROM customer_feedback WHERE kind = 'CASE'
) counts(gold_table, row_count)
