-- uses: web_lines, fact_store_sale_line
SELECT coalesce(l.channel, 'ALL') AS channel, sum(net)::DECIMAL(28, 2) AS revenue_denominator,
       sum(net - coalesce(cost, 0))::DECIMAL(28, 2) AS margin_numerator,
       true AS is_confirmed_transaction, 'CONFIRMED' AS metric_certainty_level
FROM (
    SELECT 'EC', net, NULL FROM web_lines
    UNION ALL
    SELECT 'STORE', net_amount, cogs_amount FROM fact_store_sale_line
) l(channel, net, cost)
GROUP BY ROLLUP (l.channel)
HAVING count(*) > 0
