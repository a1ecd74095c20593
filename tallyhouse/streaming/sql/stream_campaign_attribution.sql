-- uses: campaign_attribution
SELECT order_id, attributed_session_id, started_ts AS session_start, confidence,
       metric_certainty_level
FROM campaign_attribution
JOIN shop_sessions ON session_id = attributed_session_id
