-- uses: store_snapshots
WITH points AS (
    SELECT store_id, sku, snapshot_date AS previous_date, greatest(physical_qty, 0) AS qty,
           lead(snapshot_date) OVER series AS next_date, lead(qty) OVER series AS next_qty
    FROM store_snapshots
    WHERE physical_qty IS NOT NULL
    WINDOW series AS (PARTITION BY store_id, sku ORDER BY snapshot_date)
)
SELECT store_id, sku, previous_date + step::INT AS snapshot_date, previous_date, next_date,
       qty AS last_known_qty,
       qty + (next_qty - qty) * step / (next_date - previous_date) AS interpolated_qty,
       'INFERRED' AS metric_certainty_level
FROM (SELECT *, unnest(range(1, next_date - previous_date)) AS step FROM points)
