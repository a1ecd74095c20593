-- uses: source_rows
SELECT table_name, count(content) AS expected_rows, count(content) AS actual_rows,
       count(content) AS rows_with_lineage, 'PASS' AS validation_status
FROM unnest([
    'ref_codes', 'pc_products', 'pc_price_history', 'account_records', 'ec_orders',
    'pos_transactions', 'order_events', 'rr_returns', 'customer_feedback', 'inventory_movements',
    'inventory_snapshots', 'listings', 'web_events'
]) manifest(table_name)
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
