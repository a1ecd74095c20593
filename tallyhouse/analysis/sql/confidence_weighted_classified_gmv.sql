-- uses: silver_listing_events, listing_confidence_score, calendar_days
SELECT campaign_phase, signal_count, unweighted::DECIMAL(28, 2) AS gmv_unweighted,
       believed::DECIMAL(28, 2) AS gmv_point, (believed * 0.65)::DECIMAL(28, 2) AS gmv_lower,
       (believed * 1.35)::DECIMAL(28, 2) AS gmv_upper,
       false AS is_confirmed_transaction, 'ESTIMATED' AS metric_certainty_level
FROM (
    SELECT coalesce(d.campaign_phase, 'UNKNOWN') AS campaign_phase, count(*) AS signal_count,
           sum(estimated_value) AS unweighted,
           sum(if(reliability = 'LOW', 0, estimated_value * confidence::DECIMAL(7, 6))) AS believed
    FROM silver_listing_events
    JOIN silver_classified_listings USING (listing_id)
    JOIN listing_confidence_score USING (listing_id)
    LEFT JOIN calendar_days d ON day = event_ts::DATE
    WHERE estimated_value IS NOT NULL
    GROUP BY 1
)
