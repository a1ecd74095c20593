-- uses: order_scans
SELECT ref,
       min(ts) FILTER (event_type = 'CAPTURED') AS captured_ts,
       min(ts) FILTER (event_type = 'PICKED_UP') AS picked_ts,
       min(ts) FILTER (event_type IN ('DELIVERED', 'BOPIS_COLLECTED')) AS stamped_ts,
       min(ts) FILTER (event_type = 'BOPIS_READY') AS ready_ts,
       min(ts) FILTER (event_type = 'BOPIS_COLLECTED') AS collected_ts,
       count(*) FILTER (event_type = 'BOPIS_COLLECTED') AS collection_scans,
       CASE WHEN stamped_ts < picked_ts - INTERVAL 72 HOUR THEN 'UNRELIABLE'
            WHEN stamped_ts < picked_ts THEN 'INFERRED'
            ELSE 'CONFIRMED' END AS certainty,
       if(certainty = 'INFERRED', picked_ts + INTERVAL 36 HOUR, stamped_ts) AS delivered_ts
FROM order_scans
GROUP BY ref
