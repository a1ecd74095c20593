-- uses: store_lines
SELECT txn_id, line_id, store_id, line.line_total AS line_total, net AS expected_net,
       (line.line_total - net)::DECIMAL(18, 2) AS difference
FROM store_lines
WHERE abs(difference) > 0.01
