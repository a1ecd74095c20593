-- uses: silver_shipments, web_orders
SELECT shipment_id, order_id, carrier_code,
       if(metric_certainty_level = 'UNRELIABLE', NULL, delivered_ts::DATE - order_date)::INT
           AS delivery_days,
       sla_max_days, delivery_days - sla_max_days AS delta_days, delta_days <= 0 AS sla_met
FROM silver_shipments
LEFT JOIN web_orders ON order_number = order_ref
LEFT JOIN ref_codes ON code_set = 'DELIVERY_METHOD' AND code = delivery_method
