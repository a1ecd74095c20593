-- uses: anomaly_resolution_run
SELECT anomaly_code, anomaly_name, category, total_flagged AS affected_rows
FROM anomaly_resolution_run
