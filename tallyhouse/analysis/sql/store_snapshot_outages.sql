-- uses: store_snapshots
WITH silent AS (
    SELECT store_id, unnest((
        SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
        FROM store_snapshots
    ))::DATE AS day
    FROM (SELECT DISTINCT store_id FROM store_snapshots)
    EXCEPT
    SELECT store_id, snapshot_date FROM store_snapshots
), runs AS (
    SELECT store_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS outage_days
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INT AS run
        FROM silent
    )
    GROUP BY store_id, run
), series AS (
    SELECT store_id, min(snapshot_date) AS began, max(snapshot_date) AS ended
    FROM store_snapshots GROUP BY store_id, sku
)
SELECT *, (
    SELECT count(*) FROM series
    WHERE store_id = r.store_id AND began < first_date AND ended > last_date
) AS skus_affected
FROM runs r
