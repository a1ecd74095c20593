-- uses: milestones_by_reference
SELECT ref AS order_ref, captured_ts, picked_ts, delivered_ts, certainty AS metric_certainty_level
FROM milestones_by_reference
WHERE ref <> ''
