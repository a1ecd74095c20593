-- Every web order with its milestones, if it has any.
-- uses: web_orders, milestones_by_reference
SELECT *, (epoch(delivered_ts) - epoch(placed_ts)) / 3600 AS lifecycle_hours
FROM web_orders
LEFT JOIN milestones_by_reference ON ref = order_number
