WITH counted AS (
    SELECT *, (account_name, loyalty_tier) AS state FROM account_records
    WHERE source_system IN ('LOYALTY', 'EC', 'POS')
    QUALIFY record_id = max(record_id) OVER (PARTITION BY account_id, changed_at)
), versions AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT account_id AS customer_id, changed_at AT TIME ZONE 'UTC' AS valid_from,
       sha256(account_id) AS customer_key, account_name, loyalty_tier,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
