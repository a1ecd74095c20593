-- uses: delivered_orders, calendar_days
SELECT campaign_phase, count(*) AS fulfilled_orders,
       count(*) FILTER (coalesce(collection_scans, 0) = 0) AS unconfirmed_orders,
       avg((epoch(ready_ts) - epoch(placed_ts)) / 3600) FILTER (collection_scans > 0)
           AS avg_ready_hours,
       avg((epoch(collected_ts) - epoch(ready_ts)) / 3600) AS avg_wait_hours
FROM delivered_orders
JOIN calendar_days ON day = order_date
WHERE delivery_method = 'BOPIS' AND status = 'DELIVERED'
GROUP BY campaign_phase
