-- Web orders with their instant, canonical status and the buyer that a guest stands for.
-- uses: time_texts
SELECT o.*, t.ts AS placed_ts, t.ts::DATE AS order_date,
       coalesce(c.canonical_code, upper(trim(o.order_status, ' '))) AS status,
       if(customer_id = '9999', 'GUEST-' || coalesce(session_id, order_number), customer_id)
           AS buyer,
       if(trim(promo_code, ' ') <> '', promo_code, NULL) AS promo
FROM ec_orders o
LEFT JOIN time_texts t ON t.text = o.placed_time
LEFT JOIN ref_codes c ON c.code_set = 'EC_STATUS' AND c.code = upper(trim(o.order_status, ' '))
