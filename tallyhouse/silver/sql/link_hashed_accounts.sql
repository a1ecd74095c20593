-- uses: current_accounts
WITH hashed AS (
    SELECT * FROM account_records WHERE source_system = 'NL'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, record_id DESC) = 1
), matches AS (
    SELECT account_id, customer_id, if(count(*) = 2, 'BOTH', min(way)) AS way
    FROM (
        SELECT h.account_id, c.account_id AS customer_id, 'EMAIL' AS way
        FROM hashed h JOIN current_accounts c ON md5(c.email) = lower(trim(h.email_hash, ' '))
        UNION ALL
        SELECT h.account_id, c.account_id, 'PHONE'
        FROM hashed h JOIN current_accounts c ON md5(c.phone) = lower(trim(h.phone_hash, ' '))
    )
    GROUP BY account_id, customer_id
)
SELECT account_id, first(m.customer_id ORDER BY way, m.customer_id) AS customer_id,
       min(way) AS matched_on, count(way) AS candidate_count
FROM hashed
LEFT JOIN matches m USING (account_id)
GROUP BY account_id
