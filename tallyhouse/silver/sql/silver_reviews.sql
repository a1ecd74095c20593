-- uses: delivered_orders
SELECT feedback_id AS review_id, order_id, sku, stars, ts AS review_ts,
       (ts::DATE - delivered_ts::DATE)::INT AS days_post_delivery,
       if(days_post_delivery < 0, false, f.is_verified_purchase) AS is_verified_purchase,
       if(days_post_delivery < 0, 'REVIEW_BEFORE_DELIVERY', NULL) AS anomaly_reason_code,
       if(days_post_delivery < 0, 'SET_VERIFIED_PURCHASE_FALSE', NULL) AS resolution_method
FROM customer_feedback f
LEFT JOIN time_texts ON text = created_time
LEFT JOIN delivered_orders USING (order_id)
WHERE kind = 'REVIEW'
