-- uses: sold_lines
SELECT channel, sale_date, sum(sales)::BIGINT AS sale_count,
       coalesce(sum(gross), 0)::DECIMAL(28, 2) AS gsv, coalesce(sum(net), 0)::DECIMAL(28, 2) AS ncr
FROM (
    SELECT channel, sale_ts::DATE AS sale_date, 0 AS sales, gross, net FROM sold_lines
    UNION ALL SELECT 'EC', order_date, 1, NULL, NULL FROM web_orders
    UNION ALL SELECT 'STORE', sale_date, 1, NULL, NULL FROM store_receipts
)
WHERE sale_date IS NOT NULL
GROUP BY ALL
