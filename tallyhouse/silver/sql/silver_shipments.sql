-- uses: order_scans
SELECT shipment_id, order_ref, carrier_code, pickup_ts, stamped AS delivered_ts_original,
       if(early AND NOT far, pickup_ts + INTERVAL 36 HOUR, stamped) AS delivered_ts,
       if(early, 'DELIVERED_BEFORE_SHIPPED', NULL) AS anomaly_reason_code,
       CASE WHEN far THEN 'ESCALATED_MANUAL_REVIEW' WHEN early THEN 'CORRECTED_DELIVERY_TS' END
           AS resolution_method,
       CASE WHEN far THEN 'UNRELIABLE' WHEN early THEN 'INFERRED' ELSE 'CONFIRMED' END
           AS metric_certainty_level
FROM (
    SELECT shipment_id, min(ref) AS order_ref, min(carrier_code) AS carrier_code,
           min(ts) FILTER (event_type = 'PICKED_UP') AS pickup_ts,
           min(ts) FILTER (event_type = 'DELIVERED') AS stamped,
           stamped < pickup_ts AS early, stamped < pickup_ts - INTERVAL 72 HOUR AS far
    FROM order_scans
    WHERE source_system = 'DC' AND shipment_id IS NOT NULL
    GROUP BY shipment_id
)
