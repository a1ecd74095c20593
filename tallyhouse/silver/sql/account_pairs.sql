-- Every pair of accounts under every pass that it meets, with no filtering of candidates.
-- uses: current_accounts
WITH held AS (SELECT account_id, len(words) AS size, unnest(words) AS word FROM current_accounts)
SELECT * FROM (
    SELECT a.account_id, b.account_id AS partner, 1.0::DOUBLE AS score, 1 AS pass_no
    FROM current_accounts a JOIN current_accounts b USING (card)
    UNION ALL
    SELECT a.account_id, b.account_id, 0.98, 2
    FROM current_accounts a JOIN current_accounts b USING (email)
    UNION ALL
    SELECT a.account_id, b.account_id, 0.95, 3
    FROM current_accounts a JOIN current_accounts b USING (phone)
    UNION ALL
    SELECT a.account_id, b.account_id, count(*) / (a.size + b.size - count(*)), 4
    FROM held a JOIN held b USING (word)
    GROUP BY a.account_id, b.account_id, a.size, b.size
)
WHERE account_id <> partner
