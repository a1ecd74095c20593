-- uses: revenue_waterfall, kpi_revenue_leakage, kpi_estimated_classified_gmv
SELECT step_name AS metric, amount, 'CONFIRMED' AS metric_certainty_level
FROM revenue_waterfall WHERE step_name IN ('GSV', 'NCR')
UNION ALL
SELECT leakage_type, leakage_amount, 'CONFIRMED'
FROM kpi_revenue_leakage WHERE leakage_type = 'RETURN_REFUND'
UNION ALL
SELECT 'ESTIMATED_CLASSIFIED_GMV', gmv_point, 'ESTIMATED' FROM kpi_estimated_classified_gmv
