-- Lines of both channels. The phase is null outside the reporting year.
-- uses: web_lines, store_lines, calendar_days
SELECT lines.*, campaign_phase
FROM (
    SELECT 'EC' AS channel, placed_ts AS sale_ts, sku, customer_id, gross, net FROM web_lines
    UNION ALL
    SELECT 'STORE', txn_ts, sku, customer_id, gross, net FROM store_lines
) lines
LEFT JOIN calendar_days ON day = sale_ts::DATE
