-- uses: store_receipts
SELECT *, line.sku AS sku, (line.quantity * line.unit_price)::DECIMAL(18, 2) AS gross,
       coalesce(line.discount_amount, 0) AS discount, (gross - discount)::DECIMAL(18, 2) AS net
FROM (
    SELECT *, unnest(txn_lines) AS line, generate_subscripts(txn_lines, 1)::INT AS line_id
    FROM store_receipts
)
