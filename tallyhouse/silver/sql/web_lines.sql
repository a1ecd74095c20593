-- uses: web_orders
SELECT *, line.sku AS sku, line.line_subtotal_excl_tax AS gross,
       if(status = 'CANCELLED', 0, line.line_subtotal_excl_tax) AS net
FROM (
    SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1)::INT AS line_id
    FROM web_orders
)
