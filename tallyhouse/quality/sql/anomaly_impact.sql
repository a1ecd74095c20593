-- uses: silver_ec_orders, silver_payments, silver_pos_transactions, silver_listing_events
-- uses: store_snapshots
SELECT anomaly_code, affected_rows, coalesce(was, 0)::DECIMAL(28, 2) AS value_before,
       coalesce(became, 0)::DECIMAL(28, 2) AS value_after,
       (value_after - value_before)::DECIMAL(28, 2) AS impact,
       if(anomaly_code = 'A4', 'ESTIMATED', 'CONFIRMED') AS metric_certainty_level
FROM (
    SELECT 'A1', count(*), sum(subtotal_excl_tax), 0 FROM silver_ec_orders
    WHERE anomaly_reason_code LIKE 'CANCELLED%'
    UNION ALL SELECT 'A2', count(*), sum(amount), 0 FROM silver_payments
    WHERE anomaly_reason_code IS NOT NULL
    UNION ALL SELECT 'A3', count(*), sum(total_incl_tax), sum(amount_excl_tax)::DECIMAL(30, 4)
    FROM silver_pos_transactions WHERE anomaly_reason_code LIKE '%MISMATCH'
    UNION ALL SELECT 'A4', count(*), sum(asking_price), sum(estimated_value)
    FROM silver_listing_events LEFT JOIN silver_classified_listings USING (listing_id)
    WHERE event_type_code = 'SELLER_SOLD'
    UNION ALL SELECT 'A5', count(*), sum(atp_qty)::BIGINT, 0
    FROM (SELECT DISTINCT * FROM inventory_snapshots)
    WHERE node_type = 'WAREHOUSE' AND atp_qty > 0 AND physical_qty = 0
    UNION ALL SELECT 'A6', count(*), sum(physical_qty)::BIGINT,
        sum(greatest(physical_qty, 0))::BIGINT
    FROM store_snapshots WHERE physical_qty < 0 OR sellable_qty < 0
    UNION ALL SELECT 'A7', count(*), sum(restocked_qty)::BIGINT, 0 FROM rr_returns
    WHERE inspection_status = 'PENDING' AND restocked_qty > 0
) sums(anomaly_code, affected_rows, was, became)
