-- uses: fact_inventory_transaction, web_lines
WITH picks AS (
    SELECT DISTINCT movement_id, node_type, m.sku, epoch_us(moved_at) AS micros
    FROM inventory_movements m JOIN fact_inventory_transaction USING (movement_id, node_type)
    WHERE b_classification IS NOT NULL
)
SELECT movement_id, node_type, p.sku, order_id,
       trunc((micros - epoch_us(placed_ts)) / 1e6)::BIGINT AS offset_seconds,
       'PROBABLE_MISSING_REF' AS b_classification
FROM picks p
LEFT JOIN web_lines l ON l.sku = p.sku AND abs(micros - epoch_us(placed_ts)) <= 86400e6
QUALIFY row_number() OVER (
    PARTITION BY movement_id, node_type ORDER BY abs(micros - epoch_us(placed_ts)), placed_ts,
        order_id
) = 1
