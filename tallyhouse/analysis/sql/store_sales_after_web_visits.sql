-- uses: silver_customer_master, silver_pos_transactions, shop_sessions, calendar_days
WITH visits AS (
    SELECT * FROM shop_sessions JOIN silver_customer_master ON account_id = customer_id
), preceded AS (
    SELECT master_id, sale_date, confirmed_excl_tax, coalesce(utm_campaign, 'NONE') AS tag
    FROM silver_pos_transactions
    JOIN store_receipts r USING (txn_id, txn_ts)
    JOIN silver_customer_master m ON m.account_id = r.customer_id
    JOIN visits USING (master_id)
    WHERE started_ts BETWEEN txn_ts - INTERVAL 48 HOUR AND txn_ts
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY started_ts DESC, session_id DESC) = 1
)
SELECT campaign_phase, tag AS utm_campaign, count(*) AS receipt_count,
       count(DISTINCT master_id) AS customer_count,
       coalesce(sum(confirmed_excl_tax), 0)::DECIMAL(28, 2) AS store_revenue,
       'INFERRED' AS metric_certainty_level
FROM preceded
JOIN calendar_days ON day = sale_date
GROUP BY campaign_phase, tag
