-- uses: web_lines, store_lines
WITH web AS (
    SELECT coalesce(sum(gross), 0) AS sold,
           coalesce(sum(gross) FILTER (status = 'CANCELLED'), 0) AS lost
    FROM web_lines WHERE year(order_date) = 2024
), store AS (
    SELECT coalesce(sum(gross), 0) AS sold, coalesce(sum(discount), 0) AS lost
    FROM store_lines WHERE year(sale_date) = 2024 AND gross IS NOT NULL
)
SELECT unnest([1, 2, 3, 4]) AS step_no,
       unnest(['GSV', 'CANCELLED_EC_REVENUE', 'POS_DISCOUNTS', 'NCR']) AS step_name,
       unnest([web.sold + store.sold, web.lost, store.lost,
               web.sold + store.sold - web.lost - store.lost])::DECIMAL(28, 2) AS amount
FROM web POSITIONAL JOIN store
