-- uses: time_texts
SELECT return_id,
       CASE WHEN order_id IS NOT NULL THEN 'EC' WHEN txn_id IS NOT NULL THEN 'STORE' END
           AS original_channel,
       coalesce(original_channel = 'EC' AND return_channel = 'STORE', false) AS is_boris_return,
       requested.ts::DATE AS request_date, received.ts::DATE AS receipt_date,
       sha256(request_date::TEXT) AS return_request_date_key,
       sha256(receipt_date::TEXT) AS return_receipt_date_key, sha256(sku) AS product_key, quantity,
       list_sum([refund.refund_amount FOR refund IN refunds])::DECIMAL(18, 2) AS refund_amount,
       parent_code AS fault, 'CONFIRMED' AS metric_certainty_level
FROM rr_returns
LEFT JOIN time_texts requested ON requested.text = request_time
LEFT JOIN time_texts received ON received.text = receipt_time
LEFT JOIN ref_codes ON code_set = 'RETURN_REASON' AND code = reason_code
