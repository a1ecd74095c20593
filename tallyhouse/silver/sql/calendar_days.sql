-- Each date of the reporting year with its campaign phase.
SELECT range::DATE AS day, CASE
    WHEN day < '2024-08-01' THEN 'BASELINE'
    WHEN day < '2024-08-08' THEN 'RAMP'
    WHEN day < '2024-08-29' THEN 'CAMPAIGN'
    ELSE 'POST'
END AS campaign_phase
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
