-- Every row of every extract as JSON.
SELECT 'ref_codes' AS table_name, to_json(t) AS content FROM ref_codes t
UNION ALL SELECT 'pc_products', to_json(t) FROM pc_products t
UNION ALL SELECT 'account_records', to_json(t) FROM account_records t
UNION ALL SELECT 'ec_orders', to_json(t) FROM ec_orders t
UNION ALL SELECT 'pos_transactions', to_json(t) FROM pos_transactions t
UNION ALL SELECT 'order_events', to_json(t) FROM order_events t
UNION ALL SELECT 'rr_returns', to_json(t) FROM rr_returns t
UNION ALL SELECT 'customer_feedback', to_json(t) FROM customer_feedback t
UNION ALL SELECT 'inventory_movements', to_json(t) FROM inventory_movements t
UNION ALL SELECT 'inventory_snapshots', to_json(t) FROM inventory_snapshots t
UNION ALL SELECT 'listings', to_json(t) FROM listings t
UNION ALL SELECT 'web_events', to_json(t) FROM web_events t
