-- uses: web_lines, store_lines, dim_product_history, dim_customer_history_merge
-- uses: silver_customer_master
WITH lines AS (
    SELECT 'EC' AS channel, order_id AS sale_id, line_id, placed_ts AS ts, sku,
           nullif(customer_id, '9999') AS account, customer_id = '9999' AS guest, net
    FROM web_lines
    UNION ALL
    SELECT 'STORE', txn_id, line_id, txn_ts, sku, customer_id, false, net FROM store_lines
)
SELECT channel, sale_id, line_id,
       sha256(coalesce(p.sku || '|' || epoch_us(p.valid_from), 'UNKNOWN product'))
           AS product_version_key,
       if(p.sku IS NULL, 'UNKNOWN', 'VERSION') AS product_member,
       p.valid_from AS product_valid_from, category_code,
       sha256(coalesce(c.customer_id || '|' || epoch_us(c.valid_from),
                       if(guest, 'GUEST customer', 'UNKNOWN customer'))) AS customer_version_key,
       CASE WHEN guest THEN 'GUEST' WHEN c.customer_id IS NULL THEN 'UNKNOWN' ELSE 'VERSION' END
           AS customer_member,
       c.valid_from AS customer_valid_from, loyalty_tier, master_id, net AS revenue
FROM lines l
LEFT JOIN dim_product_history p
    ON p.sku = l.sku AND ts >= p.valid_from AND coalesce(ts < p.valid_to, true)
LEFT JOIN dim_customer_history_merge c
    ON c.customer_id = account AND ts >= c.valid_from AND coalesce(ts < c.valid_to, true)
LEFT JOIN silver_customer_master ON account_id = account
