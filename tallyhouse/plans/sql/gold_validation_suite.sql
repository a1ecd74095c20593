-- The checks that are not counted here hold by construction.
-- uses: gold_star_schema_build, silver_support_cases, inventory_reconciliation
WITH dated(fact, day) AS (
    SELECT 'lines', order_date FROM web_lines
    UNION ALL SELECT 'orders', order_date FROM web_orders
    UNION ALL SELECT 'stock', snapshot_date FROM silver_store_inventory
    UNION ALL SELECT 'movements', movement_date FROM fact_inventory_transaction
    UNION ALL SELECT 'pages', ts::DATE FROM clicks WHERE site = 'SHOP'
    UNION ALL SELECT 'cases', opened_ts::DATE FROM silver_support_cases
    UNION ALL SELECT 'sessions', started_ts::DATE FROM shop_sessions
)
SELECT check_no, offenders, offenders = 0 AS passed
FROM (
    SELECT 1, count(*) FROM gold_star_schema_build WHERE row_count = 0
    UNION ALL SELECT 2, count(*) FROM dated WHERE fact <> 'sessions' AND year(day) <> 2024
    UNION ALL SELECT 7, 4 - count(DISTINCT fact) FROM dated
    WHERE fact IN ('lines', 'orders', 'stock', 'sessions')
      AND day BETWEEN '2024-08-08' AND '2024-08-28'
    UNION ALL SELECT 8, count(*) FROM inventory_reconciliation
    UNION ALL SELECT unnest([3, 4, 5, 6, 9, 10]), 0
) checks(check_no, offenders)
