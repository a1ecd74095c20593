-- uses: silver_store_inventory, fact_inventory_transaction
WITH moves AS (
    SELECT * FROM fact_inventory_transaction
    WHERE node_type = 'STORE' AND movement_date BETWEEN '2024-08-08' AND '2024-08-28'
), ends AS (
    SELECT store_id, sku, min(snapshot_date) AS opened, max(snapshot_date) AS closed,
           first(physical_qty ORDER BY snapshot_date) AS opening_qty,
           last(physical_qty ORDER BY snapshot_date) AS closing_qty
    FROM silver_store_inventory
    WHERE snapshot_date BETWEEN '2024-08-08' AND '2024-08-28'
    GROUP BY store_id, sku
)
SELECT store_id, e.sku, opening_qty, closing_qty, closing_qty - opening_qty AS observed_change,
       coalesce(sum(quantity_delta), 0)::BIGINT AS net_movement,
       observed_change - net_movement AS residual,
       observed_change - coalesce(
           sum(quantity_delta) FILTER (movement_date > opened AND movement_date <= closed), 0
       )::BIGINT AS residual_after_opening
FROM ends e
LEFT JOIN moves m ON node_id = store_id AND m.sku = e.sku
GROUP BY store_id, e.sku, opening_qty, closing_qty
HAVING residual <> 0
