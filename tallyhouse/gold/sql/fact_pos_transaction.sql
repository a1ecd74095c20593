-- uses: silver_pos_transactions
SELECT txn_id, sale_date, sha256(sale_date::TEXT) AS date_key, sha256(s.store_id) AS store_key,
       sha256(customer_id) AS customer_key, sha256(payment_method) AS payment_method_key,
       sha256('STORE') AS channel_key, s.status_code, s.total_incl_tax,
       (s.total_incl_tax - amount_excl_tax)::DECIMAL(18, 2) AS tax_amount,
       amount_excl_tax, confirmed_excl_tax, 'CONFIRMED' AS metric_certainty_level
FROM silver_pos_transactions s
JOIN store_receipts USING (txn_id)
