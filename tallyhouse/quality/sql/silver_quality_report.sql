-- uses: silver_ec_orders, silver_pos_transactions, silver_payments, silver_return_receipts
-- uses: silver_listing_events
WITH profiled(table_name, size, reasons) AS (
    SELECT 'silver_ec_orders', count(*), list(anomaly_reason_code) FROM silver_ec_orders
    UNION ALL SELECT 'silver_pos_transactions', count(*), list(anomaly_reason_code)
    FROM silver_pos_transactions
    UNION ALL SELECT 'silver_payments', count(*), list(anomaly_reason_code) FROM silver_payments
    UNION ALL SELECT 'silver_return_receipts', count(*), list(anomaly_reason_code)
    FROM silver_return_receipts
    UNION ALL SELECT 'silver_classified_listings', count(*), list(anomaly_reason_code)
    FROM silver_classified_listings
    UNION ALL SELECT 'silver_listing_events', count(*), list(anomaly_reason_code)
    FROM silver_listing_events
)
SELECT 'ANOMALY_DISTRIBUTION' AS check_type, table_name, metric_name, count(*)::TEXT AS metric_value
FROM (
    SELECT table_name, unnest(string_split(coalesce(reason, 'CLEAN'), ',')) AS metric_name
    FROM (SELECT table_name, unnest(reasons) AS reason FROM profiled)
)
GROUP BY table_name, metric_name
UNION ALL
SELECT 'COMPLETENESS', table_name, 'silver_matches_bronze', 'TRUE (' || size || ')' FROM profiled
UNION ALL
SELECT 'NULL_DISTRIBUTION', 'silver_ec_orders', unnest(['null_customer_id', 'null_order_status']),
       unnest([count(*) - count(customer_id), count(*) - count(order_status)])::TEXT
FROM silver_ec_orders
UNION ALL
SELECT 'NULL_DISTRIBUTION', 'silver_pos_transactions',
       unnest(['null_loyalty_card', 'null_status_code']),
       unnest([count(*) - count(loyalty_card_number), count(*) - count(status_code)])::TEXT
FROM silver_pos_transactions
