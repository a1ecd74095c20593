-- uses: silver_store_inventory
SELECT store_id, sku, snapshot_date, sha256(snapshot_date::TEXT) AS date_key,
       sha256(store_id) AS store_key, sha256(sku) AS product_key, physical_qty, sellable_qty,
       oversell_flag, anomaly_reason_code IS NOT NULL AS anomaly_flag, anomaly_reason_code,
       resolution_method, metric_certainty_level
FROM silver_store_inventory
