-- uses: shop_sessions
SELECT count(*) FILTER (carts > 0 AND purchases = 0) AS abandoned_numerator,
       count(*) FILTER (carts > 0) AS cart_sessions_denominator,
       count(*) FILTER (purchases > 0) AS purchase_numerator,
       count(*) FILTER (checkouts > 0) AS checkout_init_denominator,
       'CONFIRMED' AS metric_certainty_level
FROM shop_sessions
