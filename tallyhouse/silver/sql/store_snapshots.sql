-- Each snapshot that a store sent, once.
SELECT DISTINCT node_id AS store_id, sku, snapshot_date, physical_qty, sellable_qty
FROM inventory_snapshots
WHERE node_type = 'STORE'
