-- Each clickstream event once.
SELECT DISTINCT *, event_ts AT TIME ZONE 'UTC' AS ts, event_type_code AS kind,
       kind IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART') AS is_cart,
       kind IN ('CHECKOUT_INIT', 'CHECKOUT_START', 'CHECKOUT_INITIATED') AS is_checkout,
       kind IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED') AS is_purchase
FROM web_events
