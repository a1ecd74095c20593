-- uses: shop_sessions
SELECT session_id, first_cart_ts, ended_ts AS last_event_ts, carts AS cart_events,
       checkouts > 0 AS reached_checkout
FROM shop_sessions
WHERE carts > 0 AND purchases = 0
