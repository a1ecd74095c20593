-- uses: calendar_days, web_orders, store_receipts, store_snapshots, shop_sessions
SELECT day AS date_iso, sha256(day::TEXT) AS date_key, campaign_phase,
       strftime(day - INTERVAL 3 MONTH, 'FY%Y-P%m') AS fiscal_period,
       (SELECT count(*) FROM web_orders WHERE order_date = day) AS order_count,
       (SELECT count(*) FROM store_receipts WHERE sale_date = day) AS receipt_count,
       (SELECT count(*) FROM store_snapshots WHERE snapshot_date = day) AS snapshot_count,
       (SELECT count(*) FROM shop_sessions WHERE started_ts::DATE = day) AS session_count
FROM calendar_days
