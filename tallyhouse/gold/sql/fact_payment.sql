-- uses: silver_payments
SELECT event_id, order_id, ts::DATE AS payment_date, sha256(payment_date::TEXT) AS date_key,
       sha256(payment_method) AS payment_method_key, p.event_type AS payment_status,
       if(payment_status = 'CAPTURED', p.amount, 0) AS charged_amount,
       if(payment_status = 'REFUNDED', p.amount, 0) AS refunded_amount,
       reversal_liability, 'CONFIRMED' AS metric_certainty_level
FROM silver_payments p
JOIN order_scans USING (event_id)
