-- uses: fact_inventory_transaction
SELECT node_type, node_id, coalesce(m.sku, 'UNKNOWN') AS sku, movement_date,
       count(*) AS movement_count, coalesce(sum(quantity_delta), 0)::BIGINT AS net_quantity,
       count(b_classification) AS unreferenced_picks
FROM fact_inventory_transaction m
GROUP BY 1, 2, 3, 4
