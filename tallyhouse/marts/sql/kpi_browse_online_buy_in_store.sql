-- uses: shop_sessions, store_lines
WITH waits AS (
    SELECT min(sale_date - ts::DATE) AS days
    FROM clicks e
    JOIN shop_sessions s USING (session_id)
    LEFT JOIN store_lines l ON l.customer_id = s.customer_id AND l.sku = e.sku
        AND sale_date >= ts::DATE AND year(sale_date) = 2024
    WHERE site = 'SHOP' AND e.sku IS NOT NULL AND s.customer_id IS NOT NULL AND year(ts) = 2024
    GROUP BY s.customer_id, e.sku
)
SELECT count(*) FILTER (days = 0) AS browse_buy_numerator,
       count(*) FILTER (days <= 2) AS browse_buy_within_two_days,
       count(*) AS browse_denominator, 'INFERRED' AS metric_certainty_level
FROM waits
