-- uses: time_texts
SELECT source_column, row_id, ts AS ts_utc,
       CASE WHEN ts IS NOT NULL THEN 'OK' WHEN trim(text, ' ') <> '' THEN 'UNREADABLE'
            ELSE 'MISSING' END AS parse_status
FROM (
    SELECT 'ec_orders.placed_time', order_id, placed_time FROM ec_orders
    UNION SELECT 'pos_transactions.txn_time', txn_id, txn_time FROM pos_transactions
    UNION SELECT 'order_events.event_time', event_id, event_time FROM order_events
    UNION SELECT 'rr_returns.request_time', return_id, request_time FROM rr_returns
    UNION SELECT 'rr_returns.receipt_time', return_id, receipt_time FROM rr_returns
    UNION SELECT 'customer_feedback.created_time', feedback_id, created_time FROM customer_feedback
) cells(source_column, row_id, text)
LEFT JOIN time_texts USING (text)
