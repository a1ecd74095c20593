-- uses: web_lines, fact_return_line
SELECT leakage_type, coalesce(lost, 0)::DECIMAL(28, 2) AS leakage_amount,
       true AS is_confirmed_transaction, 'CONFIRMED' AS metric_certainty_level
FROM (VALUES
    ('CANCELLATION', (SELECT sum(gross) FROM web_lines WHERE status = 'CANCELLED')),
    ('RETURN_REFUND', (SELECT sum(refund_amount) FROM fact_return_line))
) losses(leakage_type, lost)
