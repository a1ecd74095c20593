-- All the values that the delivery percentiles are taken from.
-- uses: delivered_orders, calendar_days
SELECT coalesce(o.delivery_method, 'UNKNOWN') AS delivery_method, campaign_phase,
       list(lifecycle_hours) AS hours
FROM delivered_orders o
JOIN calendar_days ON day = order_date
WHERE delivered_ts IS NOT NULL AND certainty <> 'UNRELIABLE'
GROUP BY 1, 2
