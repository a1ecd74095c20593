-- uses: fact_return_line, fact_refund
SELECT count(*) AS returns_denominator, count(receipt_date - request_date) AS restocked_returns,
       (round(100 * sum(receipt_date - request_date) / restocked_returns) / 100)::DECIMAL(18, 2)
           AS avg_cycle_days,
       count(*) FILTER (is_boris_return) AS boris_returns,
       count(*) FILTER (later > 0) AS converted_numerator,
       'INFERRED' AS conversion_certainty, 'CONFIRMED' AS metric_certainty_level
FROM fact_return_line
LEFT JOIN (
    SELECT return_id, sum(revenue_impact_return_period) AS later FROM fact_refund GROUP BY 1
) USING (return_id)
