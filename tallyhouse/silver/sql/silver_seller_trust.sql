-- uses: dim_seller_upsert, seller_signals
WITH risks AS (
    SELECT seller_id, sum(weight * least(greatest(part / whole, 0), 1)) AS risk
    FROM seller_signals WHERE whole > 0 GROUP BY seller_id
)
SELECT seller_id, coalesce(risk, 0) AS seller_risk_score, 1 - seller_risk_score AS trust_score,
       CASE WHEN round(trust_score, 6) < 0.20 THEN 'SUSPENDED'
            WHEN round(trust_score, 6) < 0.40 THEN 'HIGH_RISK'
            WHEN round(trust_score, 6) < 0.65 OR is_flagged THEN 'UNDER_REVIEW'
            WHEN round(trust_score, 6) < 0.85 THEN 'STANDARD'
            ELSE 'VERIFIED_TRUSTED' END AS trust_tier,
       if(trust_tier IN ('VERIFIED_TRUSTED', 'STANDARD'), NULL,
           'SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS')
           AS anomaly_reason_code
FROM dim_seller_upsert
LEFT JOIN risks USING (seller_id)
