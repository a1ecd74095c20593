-- uses: silver_seller_trust
SELECT CASE WHEN risk < 0.40 THEN 'LOW' WHEN risk < 0.65 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_tier,
       count(*) AS seller_count, 'CONFIRMED' AS metric_certainty_level
FROM (SELECT round(seller_risk_score, 6) AS risk FROM silver_seller_trust)
GROUP BY risk_tier
