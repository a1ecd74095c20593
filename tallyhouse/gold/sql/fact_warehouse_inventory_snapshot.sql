-- uses: silver_warehouse_inventory
SELECT warehouse_id, sku, snapshot_date, sha256(snapshot_date::TEXT) AS date_key,
       sha256(warehouse_id) AS warehouse_key, sha256(sku) AS product_key,
       sha256(owner_seller_id) AS seller_key, s.* EXCLUDE (warehouse_id, sku, snapshot_date),
       'CONFIRMED' AS metric_certainty_level
FROM silver_warehouse_inventory s
JOIN (
    SELECT DISTINCT node_id AS warehouse_id, sku, snapshot_date, owner_seller_id
    FROM inventory_snapshots
) USING (warehouse_id, sku, snapshot_date)
