-- uses: clicks
SELECT session_id, min(ts) AS started_ts, max(ts) AS ended_ts, count(*) AS page_count,
       first(visitor_id ORDER BY ts, event_id) AS visitor_id,
       first(customer_id ORDER BY ts, event_id) AS customer_id,
       first(utm_campaign ORDER BY ts, event_id) AS utm_campaign,
       first(device_type ORDER BY ts, event_id) AS device_type,
       min(ts) FILTER (is_cart) AS first_cart_ts,
       count(*) FILTER (is_cart) AS carts,
       count(*) FILTER (is_checkout) AS checkouts,
       count(*) FILTER (is_purchase) AS purchases
FROM clicks
WHERE site = 'SHOP' AND session_id IS NOT NULL
GROUP BY session_id
