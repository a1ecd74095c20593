-- uses: web_lines, order_scans, shop_sessions, listing_links, order_links
WITH promotion AS (
    SELECT sha256(min(code)) AS campaign_key FROM ref_codes
    WHERE code_set = 'PROMOTION' AND parent_code = 'CAMPAIGN'
), links(fact, dimension, member_key) AS (
    SELECT 'fact_ecommerce_order_line', 'PAYMENT', sha256((
        SELECT first(payment_method ORDER BY event_id) FROM order_scans
        WHERE ref = order_number AND event_type = 'CAPTURED'
    ))
    FROM web_lines
    UNION ALL
    SELECT 'fact_return_line', unnest(['CUSTOMER', 'DELIVERY']),
           sha256(unnest([if(order_id IS NULL, t.customer_id, buyer), delivery_method]))
    FROM rr_returns
    LEFT JOIN web_orders USING (order_id)
    LEFT JOIN pos_transactions t USING (txn_id)
    UNION ALL
    SELECT 'fact_web_session', 'PROMOTION', if(utm_campaign = 'BTS2024', campaign_key, NULL)
    FROM shop_sessions, promotion
    UNION ALL
    SELECT 'fact_web_page_event', 'PROMOTION', if(utm_campaign = 'BTS2024', campaign_key, NULL)
    FROM clicks, promotion WHERE site = 'SHOP'
    UNION ALL
    SELECT 'fact_classified_listing_snapshot', unnest(['PRODUCT', 'RISK_TIER', 'CUSTOMER']),
           unnest([product_key, seller_risk_tier_key, seller_customer_key])
    FROM listing_links
    UNION ALL
    SELECT 'fact_classified_listing_event', unnest(['PRODUCT', 'RISK_TIER']),
           unnest([product_key, seller_risk_tier_key])
    FROM clicks LEFT JOIN listing_links USING (listing_id) WHERE site = 'CLASSIFIED'
    UNION ALL
    SELECT 'fact_seller_performance_snapshot', 'RISK_TIER', sha256(trust_tier)
    FROM fact_seller_performance_snapshot LEFT JOIN silver_seller_trust USING (seller_id)
    UNION ALL
    SELECT 'fact_customer_review', 'CHANNEL', channel_key
    FROM customer_feedback LEFT JOIN order_links USING (order_id) WHERE kind = 'REVIEW'
    UNION ALL
    SELECT 'fact_customer_complaint', unnest(['CHANNEL', 'SELLER']),
           unnest([channel_key, seller_key])
    FROM customer_feedback LEFT JOIN order_links USING (order_id) WHERE kind = 'CASE'
)
SELECT fact, dimension, coalesce(member_key, 'NONE') AS member_key, count(*) AS row_count
FROM links
GROUP BY ALL
