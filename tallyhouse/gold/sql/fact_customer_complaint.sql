-- uses: silver_support_cases, order_links
SELECT case_id, canonical_case_id, order_id, opened_ts, opened_ts::DATE AS opened_date,
       sha256(opened_date::TEXT) AS date_key, sha256(customer_id) AS customer_key, seller_key,
       channel_key, c.category, c.channel, c.outcome, anomaly_reason_code, resolution_method,
       'CONFIRMED' AS metric_certainty_level
FROM silver_support_cases c
JOIN customer_feedback ON feedback_id = case_id
LEFT JOIN order_links USING (order_id)
