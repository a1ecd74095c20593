SELECT account_id AS seller_id, sha256(account_id) AS seller_key,
       if(source_system = 'TS', 'BUSINESS', 'PRIVATE') AS seller_type,
       account_name, is_flagged, r.changed_at AT TIME ZONE 'UTC' AS changed_at
FROM account_records r
WHERE source_system IN ('TS', 'NL')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY r.changed_at DESC, record_id DESC) = 1
