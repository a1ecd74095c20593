-- uses: silver_support_cases, calendar_days
SELECT coalesce(d.campaign_phase, 'UNKNOWN') AS campaign_phase,
       coalesce(c.category, 'UNKNOWN') AS category, count(*) AS case_count,
       count(anomaly_reason_code) AS duplicate_count,
       count(DISTINCT canonical_case_id) AS incident_count
FROM silver_support_cases c
LEFT JOIN calendar_days d ON day = opened_ts::DATE
GROUP BY 1, 2
