WITH children(child_table, child_column, child_id, parent, value) AS (
    SELECT 'rr_returns', 'order_id', return_id, 'order', order_id::TEXT FROM rr_returns
    UNION ALL SELECT 'rr_returns', 'txn_id', return_id, 'receipt', txn_id FROM rr_returns
    UNION ALL SELECT 'customer_feedback', 'order_id', feedback_id, 'order', order_id
    FROM customer_feedback
    UNION ALL SELECT DISTINCT 'order_events', 'order_ref', event_id, 'number',
        upper(trim(order_ref, ' '))
    FROM order_events
    UNION ALL SELECT DISTINCT 'web_events', 'listing_id', event_id, 'listing', listing_id
    FROM web_events
    UNION ALL SELECT 'ec_orders', 'customer_id', order_id, 'account', customer_id FROM ec_orders
    UNION ALL SELECT 'listings', 'seller_id', listing_id, 'account', seller_id FROM listings
    UNION ALL SELECT 'listings', 'sku', listing_id, 'product', sku FROM listings
    UNION ALL SELECT 'ec_orders', 'order_lines', order_id, 'product', unnest(order_lines).sku
    FROM ec_orders
    UNION ALL SELECT 'pos_transactions', 'txn_lines', txn_id, 'product', unnest(txn_lines).sku
    FROM pos_transactions
), parents(parent, value) AS (
    SELECT 'order', order_id::TEXT FROM ec_orders
    UNION ALL SELECT 'number', order_number FROM ec_orders
    UNION ALL SELECT 'receipt', txn_id FROM pos_transactions
    UNION ALL SELECT 'listing', listing_id FROM listings
    UNION ALL SELECT 'account', account_id FROM account_records
    UNION ALL SELECT 'product', sku FROM pc_products
)
SELECT child_table, child_column, child_id, count(*) AS orphan_values
FROM children ANTI JOIN parents USING (parent, value)
WHERE value IS NOT NULL
GROUP BY ALL
