-- uses: campaign_attribution
SELECT CASE WHEN parent_code = 'CAMPAIGN' THEN 'CAMPAIGN_CODE'
            WHEN promo IS NOT NULL THEN 'OTHER_CODE'
            WHEN attributed_session_id IS NOT NULL THEN 'TAGGED_SESSION'
            ELSE 'NONE' END AS attribution,
       count(*) AS order_count, coalesce(sum(subtotal_excl_tax), 0)::DECIMAL(28, 2) AS gross_value,
       coalesce(sum(subtotal_excl_tax) FILTER (status IS DISTINCT FROM 'CANCELLED'), 0)
           ::DECIMAL(28, 2) AS confirmed_revenue,
       if(count(attributed_session_id) > 0, 'INFERRED', 'CONFIRMED') AS metric_certainty_level
FROM web_orders
LEFT JOIN campaign_attribution USING (order_id)
LEFT JOIN ref_codes ON code_set = 'PROMOTION' AND code = upper(trim(promo, ' '))
WHERE order_date BETWEEN '2024-08-08' AND '2024-08-28'
GROUP BY attribution
