-- uses: store_receipts
SELECT txn_id, txn_ts, store_id, loyalty_card_number, status AS status_code, total_incl_tax,
       amount_excl_tax, if(zeroed, 0, amount_excl_tax) AS confirmed_excl_tax,
       nullif(concat_ws(',', if(zeroed, 'CANCELLED_ORDER_IN_REVENUE', NULL),
                        if(taxed, 'TAX_SHIPPING_INCLUSION_MISMATCH', NULL)), '')
           AS anomaly_reason_code,
       nullif(concat_ws(',', if(zeroed, 'ZEROED_CANCELLED_REVENUE', NULL),
                        if(taxed, 'NORMALISED_TAX_EXCLUSIVE', NULL)), '') AS resolution_method
FROM (
    SELECT r.*, coalesce(c.canonical_code, upper(trim(status_code, ' '))) AS status,
           coalesce(total_incl_tax - tax_amount, (total_incl_tax / 1.18)::DECIMAL(18, 2))
               ::DECIMAL(18, 2) AS amount_excl_tax,
           status = 'CANCELLED' AND amount_excl_tax > 0 AS zeroed,
           amount_excl_tax <> total_incl_tax AS taxed
    FROM store_receipts r
    LEFT JOIN ref_codes c ON c.code_set = 'POS_STATUS' AND c.code = upper(trim(status_code, ' '))
)
