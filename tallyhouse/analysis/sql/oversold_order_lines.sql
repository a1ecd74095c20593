-- uses: web_lines, silver_warehouse_inventory
WITH claims AS (
    SELECT order_id, line_id, sku, order_date, line.quantity AS quantity,
           sum(line.quantity) OVER (
               PARTITION BY sku, order_date ORDER BY placed_ts, order_id, line_id
           )::BIGINT AS demand_qty
    FROM web_lines
    WHERE seller_id IS NULL AND line.quantity > 0
), last_counts AS (
    SELECT order_id, line_id, greatest(first(core_atp_qty ORDER BY snapshot_date DESC), 0) AS atp
    FROM claims JOIN silver_warehouse_inventory USING (sku)
    WHERE snapshot_date < order_date
    GROUP BY order_id, line_id, warehouse_id
)
SELECT order_id, line_id, sku, order_date, quantity, available_qty, demand_qty,
       least(demand_qty - available_qty, quantity) AS short_qty,
       'INFERRED' AS metric_certainty_level
FROM claims
JOIN (SELECT order_id, line_id, sum(atp)::BIGINT AS available_qty FROM last_counts GROUP BY ALL)
    USING (order_id, line_id)
WHERE demand_qty > available_qty
