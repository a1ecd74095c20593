-- uses: sold_lines
SELECT channel, campaign_phase, coalesce(category, 'UNKNOWN') AS category_code,
       if(channel = 'EC' AND customer_id = '9999', 'GUEST', coalesce(tier, 'UNKNOWN'))
           AS loyalty_tier,
       count(*) AS line_count, sum(net)::DECIMAL(28, 2) AS ncr
FROM (
    SELECT *,
           (SELECT first(category_code ORDER BY changed_at DESC, change_id DESC) FROM pc_products
            WHERE sku = l.sku AND changed_at AT TIME ZONE 'UTC' <= sale_ts) AS category,
           (SELECT first(loyalty_tier ORDER BY changed_at DESC, record_id DESC) FROM account_records
            WHERE account_id = customer_id AND source_system IN ('LOYALTY', 'EC', 'POS')
              AND changed_at AT TIME ZONE 'UTC' <= sale_ts) AS tier
    FROM sold_lines l
    WHERE campaign_phase IS NOT NULL
)
GROUP BY ALL
