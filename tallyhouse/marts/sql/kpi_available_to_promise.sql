-- uses: silver_warehouse_inventory
SELECT sku, warehouse_id AS location_id, snapshot_date, atp_qty,
       'CONFIRMED' AS metric_certainty_level
FROM silver_warehouse_inventory
