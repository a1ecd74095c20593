SELECT node_id AS warehouse_id, date_trunc('month', snapshot_date)::DATE AS month_start,
       count(*) AS day_count, first(atp ORDER BY snapshot_date) AS opening_atp,
       last(atp ORDER BY snapshot_date) AS closing_atp, min(atp) AS lowest_atp,
       avg(atp) AS average_atp
FROM (
    SELECT node_id, snapshot_date, sum(CASE
        WHEN atp_qty > 0 AND physical_qty = 0 OR physical_qty < 0 OR sellable_qty < 0 THEN 0
        ELSE coalesce(atp_qty, 0)
    END)::BIGINT AS atp
    FROM (SELECT DISTINCT * FROM inventory_snapshots)
    WHERE node_type = 'WAREHOUSE' AND owner_seller_id IS NULL
    GROUP BY ALL
)
GROUP BY ALL
