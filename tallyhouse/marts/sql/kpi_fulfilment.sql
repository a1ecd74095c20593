-- uses: delivered_orders
SELECT (round(sum(seconds) / (36 * count(seconds))) / 100)::DECIMAL(18, 2) AS avg_readiness_hours,
       count(seconds) AS readiness_orders,
       count(*) FILTER (lifecycle_hours <= 120) AS on_time_numerator,
       count(delivered_ts) AS delivered_denominator,
       count(*) - count(captured_ts) AS failed_numerator, count(*) AS attempts_denominator,
       'CONFIRMED' AS metric_certainty_level
FROM (SELECT *, epoch(captured_ts) - epoch(placed_ts) AS seconds FROM delivered_orders)
