SELECT snapshot_date,
       count(*) FILTER (atp_qty = 0 OR at_risk OR physical_qty < 0 OR sellable_qty < 0)
           AS stockout_numerator,
       count(*) AS sku_day_denominator, count(*) FILTER (at_risk) AS oversell_risk_snapshots,
       'CONFIRMED' AS metric_certainty_level
FROM (SELECT DISTINCT *, atp_qty > 0 AND physical_qty = 0 AS at_risk FROM inventory_snapshots)
WHERE node_type = 'WAREHOUSE'
GROUP BY snapshot_date
