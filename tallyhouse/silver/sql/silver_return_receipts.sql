-- uses: time_texts
SELECT return_id, ts AS receipt_ts,
       if(pending, 0, r.restocked_qty) AS restocked_qty, r.restocked_qty AS restocked_qty_original,
       if(opened, 'OPEN_BOX', r.restocked_as_condition) AS restocked_as_condition,
       r.restocked_as_condition AS restocked_as_condition_original,
       nullif(concat_ws(',', if(pending, 'RETURNED_STOCK_COUNTED_BEFORE_INSPECTION', NULL),
                        if(opened, 'OPEN_BOX_SOLD_AS_NEW', NULL)), '') AS anomaly_reason_code,
       nullif(concat_ws(',', if(pending, 'ZEROED_RESTOCK_PRE_INSPECTION', NULL),
                        if(opened, 'CORRECTED_CONDITION_OPEN_BOX', NULL)), '') AS resolution_method
FROM (
    SELECT *, inspection_status = 'PENDING' AND restocked_qty > 0 AS pending,
           condition_on_receipt = 'OPENED' AND restocked_as_condition = 'NEW' AS opened
    FROM rr_returns
) r
LEFT JOIN time_texts ON text = receipt_time
