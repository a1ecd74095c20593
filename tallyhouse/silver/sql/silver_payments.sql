-- uses: order_scans, web_orders
WITH cancellations AS (
    SELECT order_id, make_timestamp(min(entry.status_epoch) * 1000000) AS cancelled_ts
    FROM (SELECT order_id, unnest(status_history) AS entry FROM ec_orders)
    LEFT JOIN ref_codes ON code_set = 'EC_STATUS' AND code = upper(trim(entry.status, ' '))
    WHERE coalesce(canonical_code, upper(trim(entry.status, ' '))) = 'CANCELLED'
    GROUP BY order_id
)
SELECT event_id, order_id, event_type, ts AS event_ts, amount, cancelled_ts,
       if(owed, amount, 0) AS reversal_liability,
       coalesce(owed AND ts > cancelled_ts, false) AS strictly_after_cancel,
       if(owed, 'PAYMENT_CAPTURED_AFTER_CANCELLATION', NULL) AS anomaly_reason_code,
       if(owed, 'FLAGGED_REVERSAL_REQUIRED', NULL) AS resolution_method
FROM (
    SELECT *, event_type = 'CAPTURED' AND status = 'CANCELLED' AS owed
    FROM order_scans
    LEFT JOIN web_orders ON order_number = ref
    LEFT JOIN cancellations USING (order_id)
    WHERE source_system = 'PG'
)
