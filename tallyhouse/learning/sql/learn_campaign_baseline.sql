-- uses: store_lines
WITH daily AS (SELECT store_id, sale_date, sum(net) AS revenue FROM store_lines GROUP BY ALL),
fits AS (
    SELECT store_id, regr_slope(coalesce(revenue, 0), day_no) AS slope,
           regr_intercept(coalesce(revenue, 0), day_no) AS intercept
    FROM (
        SELECT DISTINCT store_id, unnest(range(213)) AS day_no FROM store_receipts
        WHERE store_id IS NOT NULL AND sale_date BETWEEN '2024-01-01' AND '2024-07-31'
    )
    LEFT JOIN (SELECT *, sale_date - DATE '2024-01-01' AS day_no FROM daily)
        USING (store_id, day_no)
    GROUP BY store_id
)
SELECT store_id, slope AS daily_trend,
       list_sum([intercept + slope * day_no FOR day_no IN range(220, 241)]) AS expected_ncr,
       coalesce(earned, 0)::DECIMAL(28, 2) AS actual_ncr,
       actual_ncr - expected_ncr AS incremental_ncr,
       'ESTIMATED' AS metric_certainty_level
FROM fits
LEFT JOIN (
    SELECT store_id, sum(revenue) AS earned FROM daily
    WHERE sale_date BETWEEN '2024-08-08' AND '2024-08-28' GROUP BY store_id
) USING (store_id)
