-- uses: shop_sessions, calendar_days
WITH reached AS (
    SELECT DISTINCT session_id, parent_code AS funnel_stage, true AS was_reached
    FROM clicks JOIN ref_codes ON code_set = 'STEP' AND code = kind
    WHERE site = 'SHOP'
)
SELECT campaign_phase, stage_no, funnel_stage,
       count(*) FILTER (was_reached OR stage_no = 1) AS session_count,
       session_count / nullif(
           lag(session_count) OVER (PARTITION BY campaign_phase ORDER BY stage_no), 0) AS conversion
FROM (
    SELECT session_id, campaign_phase, unnest([1, 2, 3, 4, 5]) AS stage_no,
           unnest(['VISIT', 'PRODUCT', 'CART', 'CHECKOUT', 'PURCHASE']) AS funnel_stage
    FROM shop_sessions JOIN calendar_days ON day = started_ts::DATE
)
LEFT JOIN reached USING (session_id, funnel_stage)
GROUP BY campaign_phase, stage_no, funnel_stage
