-- uses: store_snapshots
SELECT coalesce(sum(observed - negative), 0)::BIGINT AS accurate_numerator,
       coalesce(sum(days), 0)::BIGINT AS snapshot_denominator,
       coalesce(sum(negative), 0)::BIGINT AS negative_snapshots,
       coalesce(sum(days - observed), 0)::BIGINT AS reconstructed_snapshots,
       'CONFIRMED' AS metric_certainty_level
FROM (
    SELECT max(snapshot_date) - min(snapshot_date) + 1 AS days, count(*) AS observed,
           count(*) FILTER (physical_qty < 0 OR sellable_qty < 0) AS negative
    FROM store_snapshots
    GROUP BY store_id, sku
)
