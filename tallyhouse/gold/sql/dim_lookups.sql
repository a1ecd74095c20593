SELECT code_set, code,
       CASE WHEN code_set = 'CONDITION' THEN 'dim_listing_condition'
            WHEN code_set = 'RISK_TIER' THEN 'dim_seller_risk_tier'
            WHEN code_set LIKE '%MOVEMENT' THEN 'dim_movement_type'
            ELSE 'dim_' || lower(code_set) END AS dimension_name,
       sha256(if(code_set LIKE '%MOVEMENT', code_set || '|' || code, code)) AS member_key,
       canonical_code, code_name, parent_code, sla_min_days, sla_max_days
FROM ref_codes
WHERE code_set IN (
    'STORE', 'WAREHOUSE', 'PROMOTION', 'CHANNEL', 'PAYMENT_METHOD', 'DELIVERY_METHOD', 'CONDITION',
    'RETURN_REASON', 'STEP', 'RISK_TIER', 'STORE_MOVEMENT', 'WAREHOUSE_MOVEMENT'
)
