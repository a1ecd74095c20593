SELECT movement_id, node_type, node_id, sku, day AS movement_date, sha256(day::TEXT) AS date_key,
       sha256(sku) AS product_key, kind AS movement_type,
       CASE WHEN kind IN ('PICK', 'DMG') THEN -quantity
            WHEN kind IN ('RCVD', 'RET') THEN quantity END
           AS quantity_delta,
       if(unreferenced, 'INVENTORY_MOVEMENT_NO_ORDER_REF', NULL) AS anomaly_reason_code,
       if(unreferenced, 'PROBABLE_MISSING_REF', NULL) AS b_classification,
       if(unreferenced, 'INFERRED', 'CONFIRMED') AS metric_certainty_level
FROM (
    SELECT DISTINCT m.*, (moved_at AT TIME ZONE 'UTC')::DATE AS day,
           coalesce(canonical_code, upper(trim(movement_type, ' '))) AS kind,
           kind = 'PICK' AND coalesce(trim(reference_number, ' '), '') = '' AS unreferenced
    FROM inventory_movements m
    LEFT JOIN ref_codes
        ON code_set = node_type || '_MOVEMENT' AND code = upper(trim(movement_type, ' '))
)
