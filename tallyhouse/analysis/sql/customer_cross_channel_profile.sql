-- uses: silver_customer_master, web_lines, store_lines, shop_sessions, silver_support_cases
-- uses: link_hashed_accounts
WITH people AS (SELECT account_id AS customer_id, master_id FROM silver_customer_master),
signed_in AS (SELECT * FROM people WHERE customer_id <> '9999'),
own_sales AS (
    SELECT master_id, order_id, NULL AS txn_id, placed_ts AS ts
    FROM web_orders JOIN signed_in USING (customer_id)
    UNION ALL
    SELECT master_id, NULL, txn_id, txn_ts FROM store_receipts JOIN people USING (customer_id)
), figures AS (
    SELECT master_id, count(*) AS accounts FROM people GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, count(order_id) AS orders, count(txn_id) AS receipts, max(ts) AS last_sale
    FROM own_sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, count(*) AS sessions
    FROM shop_sessions JOIN people USING (customer_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, sum(net) AS web FROM web_lines JOIN signed_in USING (customer_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, sum(net) AS store
    FROM store_lines JOIN people USING (customer_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, count(*) AS returned,
           sum(list_sum([paid.refund_amount FOR paid IN refunds])) AS refunded
    FROM rr_returns r
    JOIN own_sales s ON if(r.order_id IS NULL, r.txn_id = s.txn_id, r.order_id = s.order_id)
    GROUP BY master_id
    UNION ALL BY NAME
    SELECT master_id, count(DISTINCT canonical_case_id) AS incidents
    FROM silver_support_cases
    JOIN customer_feedback ON feedback_id = case_id
    JOIN signed_in USING (customer_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT master_id, count(*) AS ads
    FROM listings
    JOIN link_hashed_accounts ON account_id = seller_id
    JOIN people USING (customer_id) WHERE site = 'CLASSIFIED' GROUP BY ALL
)
SELECT master_id, max(accounts) AS account_count, coalesce(max(orders), 0) AS order_count,
       coalesce(max(receipts), 0) AS receipt_count, coalesce(max(sessions), 0) AS session_count,
       coalesce(max(web), 0)::DECIMAL(28, 2) AS web_revenue,
       coalesce(max(store), 0)::DECIMAL(28, 2) AS store_revenue, max(last_sale) AS last_sale_ts,
       coalesce(max(returned), 0) AS return_count,
       coalesce(max(refunded), 0)::DECIMAL(28, 2) AS refund_amount,
       coalesce(max(incidents), 0) AS incident_count, coalesce(max(ads), 0) AS listing_count
FROM figures
GROUP BY master_id
