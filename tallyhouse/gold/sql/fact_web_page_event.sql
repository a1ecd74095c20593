-- uses: clicks
SELECT event_id, session_id, if(session_id IS NULL, NULL, row_number() OVER visit)::INT AS event_no,
       event_type_code, parent_code AS funnel_stage, utm_campaign,
       sha256(ts::DATE::TEXT) AS date_key, sha256(sku) AS product_key,
       if(session_id IS NULL, NULL, (epoch_us(lead(ts) OVER visit) - epoch_us(ts)) // 1000000)
           AS seconds_on_page,
       'CONFIRMED' AS metric_certainty_level
FROM clicks
LEFT JOIN ref_codes ON code_set = 'STEP' AND code = event_type_code
WHERE site = 'SHOP'
WINDOW visit AS (PARTITION BY session_id ORDER BY ts, event_id)
