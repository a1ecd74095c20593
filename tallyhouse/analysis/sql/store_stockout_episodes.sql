-- uses: silver_store_inventory
SELECT store_id, sku, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*)::INT AS stockout_days,
       (count(*) FILTER (metric_certainty_level = 'INFERRED'))::INT AS reconstructed_days,
       max(snapshot_date) = max(series_end) AS is_open
FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY store_id, sku) AS series_end,
           count(*) FILTER (sellable_qty IS DISTINCT FROM 0)
               OVER (PARTITION BY store_id, sku ORDER BY snapshot_date) AS days_in_stock
    FROM silver_store_inventory
)
WHERE sellable_qty = 0
GROUP BY store_id, sku, days_in_stock
