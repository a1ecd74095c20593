-- uses: clicks
WITH contacts AS (
    SELECT * FROM clicks WHERE site = 'CLASSIFIED' AND kind IN ('CHAT', 'PHN_REVEAL', 'OFFER_ACC')
), looks AS (
    SELECT session_id, ts::DATE AS day,
           EXISTS (FROM contacts c WHERE c.ts::DATE = v.ts::DATE) AS same_day,
           EXISTS (FROM contacts c WHERE c.visitor_id = v.visitor_id
                   AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 24 HOUR) AS followed
    FROM clicks v
    WHERE site = 'SHOP' AND sku IS NOT NULL
)
SELECT count(DISTINCT day) FILTER (same_day) AS contact_followup_numerator,
       count(DISTINCT day) AS product_view_days_denominator,
       count(DISTINCT session_id) FILTER (followed) AS followed_sessions,
       count(DISTINCT session_id) AS view_sessions, 'INFERRED' AS metric_certainty_level
FROM looks
