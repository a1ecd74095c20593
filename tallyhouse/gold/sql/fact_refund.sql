-- uses: web_orders, store_receipts
SELECT return_id, refund_no, refund_amount, sale_month, recognised_month,
       if(later, 0, coalesce(refund_amount, 0)) AS revenue_impact_original_period,
       if(later, coalesce(refund_amount, 0), 0) AS revenue_impact_return_period,
       if(later AND refund_amount < paid_amount, 'PARTIAL_REFUND_PERIOD_AMBIGUOUS', NULL)
           AS anomaly_reason_code,
       if(later AND refund_amount < paid_amount, 'RECOGNISE_IN_RETURN_PERIOD', NULL)
           AS b_classification
FROM (
    SELECT r.*, refund.refund_amount AS refund_amount,
           date_trunc('month', if(r.order_id IS NULL, sale_date, order_date))::DATE AS sale_month,
           date_trunc('month', refund.refunded_at AT TIME ZONE 'UTC')::DATE AS recognised_month,
           recognised_month > sale_month AS later
    FROM (
        SELECT *, unnest(refunds) AS refund, generate_subscripts(refunds, 1)::INT AS refund_no
        FROM rr_returns
    ) r
    LEFT JOIN web_orders USING (order_id)
    LEFT JOIN store_receipts USING (txn_id)
)
