-- uses: web_orders
SELECT order_id, placed_ts, status AS order_status, buyer AS customer_id, subtotal_excl_tax,
       if(zeroed, 0, subtotal_excl_tax) AS confirmed_subtotal,
       coalesce(zeroed OR guest, false) AS anomaly_flag,
       nullif(concat_ws(',', if(zeroed, 'CANCELLED_ORDER_IN_REVENUE', NULL),
                        if(guest, 'PLACEHOLDER_CUSTOMER_ID_COLLISION', NULL)), '')
           AS anomaly_reason_code,
       nullif(concat_ws(',', if(zeroed, 'ZEROED_CANCELLED_REVENUE', NULL),
                        if(guest, 'REKEYED_GUEST_BUCKET', NULL)), '') AS resolution_method
FROM (
    SELECT *, status = 'CANCELLED' AND subtotal_excl_tax > 0 AS zeroed,
        customer_id = '9999' AS guest
    FROM web_orders
)
