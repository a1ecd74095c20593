-- The sales channel and seller that each web order leads to.
SELECT order_id, sha256(seller_id) AS seller_key,
       sha256(CASE WHEN delivery_method = 'BOPIS' THEN 'BOPIS'
                   WHEN seller_id IS NOT NULL THEN 'MARKETPLACE' ELSE 'EC' END) AS channel_key
FROM ec_orders
