-- Store receipts with their instant.
-- uses: time_texts
SELECT r.*, t.ts AS txn_ts, t.ts::DATE AS sale_date
FROM pos_transactions r
LEFT JOIN time_texts t ON t.text = r.txn_time
