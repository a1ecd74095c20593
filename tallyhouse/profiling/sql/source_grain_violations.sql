WITH feeds(table_name, grain, content) AS (
    SELECT 'inventory_movements', to_json((movement_id, node_type)), to_json(t)
    FROM inventory_movements t
    UNION ALL SELECT 'inventory_snapshots', to_json((node_id, sku, snapshot_date)), to_json(t)
    FROM inventory_snapshots t
    UNION ALL SELECT 'web_events', to_json((session_id, event_id)), to_json(t) FROM web_events t
    UNION ALL SELECT 'order_events', to_json(event_id), to_json(t) FROM order_events t
    UNION ALL SELECT 'account_records', to_json((account_id, changed_at)), to_json(t)
    FROM account_records t
    UNION ALL SELECT 'pc_products', to_json((sku, changed_at)), to_json(t) FROM pc_products t
), grains AS (
    SELECT table_name, count(*) AS holders, count(DISTINCT content) AS variants
    FROM feeds GROUP BY table_name, grain
)
SELECT table_name, coalesce(sum(holders), 0)::BIGINT AS row_count,
       count(*) FILTER (holders > 1) AS duplicate_groups, row_count - count(holders) AS excess_rows,
       count(*) FILTER (variants > 1) AS conflicting_groups, duplicate_groups = 0 AS passed
FROM unnest([
    'inventory_movements', 'inventory_snapshots', 'web_events', 'order_events', 'account_records',
    'pc_products'
]) checked(table_name)
LEFT JOIN grains USING (table_name)
GROUP BY table_name
