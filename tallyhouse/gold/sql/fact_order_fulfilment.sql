-- uses: delivered_orders
SELECT order_id, placed_ts, captured_ts, picked_ts, delivered_ts,
       (epoch(captured_ts) - epoch(placed_ts)) / 3600 AS placed_to_captured_hours,
       (epoch(delivered_ts) - epoch(picked_ts)) / 3600 AS picked_to_delivered_hours,
       lifecycle_hours AS total_lifecycle_hours,
       coalesce(delivery_method = 'BOPIS' AND status = 'DELIVERED', false)
           AND coalesce(collection_scans, 0) = 0 AS collection_unconfirmed,
       if(collection_unconfirmed, 'BOPIS_PICKUP_CONFIRMATION_MISSING', NULL) AS anomaly_reason_code,
       if(collection_unconfirmed, 'TREAT_AS_FULFILLED', NULL) AS b_classification,
       coalesce(certainty, 'CONFIRMED') AS metric_certainty_level
FROM delivered_orders
