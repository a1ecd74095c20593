-- uses: store_snapshots
WITH days AS (
    SELECT store_id, sku,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM store_snapshots
    GROUP BY store_id, sku
)
SELECT d.store_id, d.sku, day AS snapshot_date,
       if(s.physical_qty < 0, 0, s.physical_qty) AS physical_qty,
       if(s.sellable_qty < 0, 0, s.sellable_qty) AS sellable_qty,
       coalesce(day = s.snapshot_date AND (s.physical_qty < 0 OR s.sellable_qty < 0), false)
           AS oversell_flag,
       CASE WHEN day > s.snapshot_date THEN 'MISSING_INVENTORY_SNAPSHOT_DAY'
            WHEN oversell_flag THEN 'NEGATIVE_ATP' END AS anomaly_reason_code,
       CASE WHEN day > s.snapshot_date THEN 'RECONSTRUCTED_SNAPSHOT'
            WHEN oversell_flag THEN 'CORRECTED_ATP_TO_ZERO' END AS resolution_method,
       if(day > s.snapshot_date, 'INFERRED', 'CONFIRMED') AS metric_certainty_level
FROM days d
ASOF JOIN store_snapshots s ON d.store_id = s.store_id AND d.sku = s.sku AND day >= s.snapshot_date
