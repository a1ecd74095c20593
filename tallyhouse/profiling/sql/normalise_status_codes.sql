SELECT u.code_set, source_code, coalesce(c.canonical_code, source_code) AS canonical_code,
       c.canonical_code IS NOT NULL AS is_mapped, count(*) AS row_count,
       count(DISTINCT spelling) AS spelling_count
FROM (
    SELECT *, coalesce(upper(trim(spelling, ' ')), '') AS source_code
    FROM (
        SELECT 'EC_STATUS' AS code_set, order_status AS spelling FROM ec_orders
        UNION ALL SELECT 'POS_STATUS', status_code FROM pos_transactions
        UNION ALL SELECT node_type || '_MOVEMENT', movement_type
        FROM (SELECT DISTINCT * FROM inventory_movements)
    )
) u
LEFT JOIN ref_codes c ON c.code_set = u.code_set AND c.code = source_code
GROUP BY 1, 2, 3, 4
