SELECT node_id AS warehouse_id, sku, snapshot_date,
       if(s.physical_qty < 0, 0, s.physical_qty) AS physical_qty,
       if(s.sellable_qty < 0, 0, s.sellable_qty) AS sellable_qty,
       atp AS atp_qty,
       if(owner_seller_id IS NULL, atp, 0) AS core_atp_qty,
       if(owner_seller_id IS NULL, 0, atp) AS third_party_atp_qty,
       nullif(concat_ws(',', if(phantom, 'ATP_MISMATCH_WEBSITE_VS_WAREHOUSE', NULL),
                        if(negative, 'NEGATIVE_ATP', NULL)), '') AS anomaly_reason_code,
       if(phantom OR negative, 'CORRECTED_ATP_TO_ZERO', NULL) AS resolution_method
FROM (
    SELECT DISTINCT *, atp_qty > 0 AND physical_qty = 0 AS phantom,
           physical_qty < 0 OR sellable_qty < 0 AS negative,
           if(phantom OR negative, 0, atp_qty) AS atp
    FROM inventory_snapshots
    WHERE node_type = 'WAREHOUSE'
) s
