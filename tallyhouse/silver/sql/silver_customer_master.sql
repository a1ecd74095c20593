-- uses: account_pairs
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM account_pairs WHERE score >= 0.9),
reached(account_id, other) AS (
    SELECT account_id, account_id FROM current_accounts
    UNION
    SELECT r.account_id, l.partner FROM reached r JOIN links l ON l.account_id = r.other
)
SELECT account_id, master_id, count(*) OVER same_master AS group_size,
       first_value(account_name IGNORE NULLS) OVER same_master AS best_name,
       if(group_size > 1, 'CROSS_CHANNEL_IDENTITY_AMBIGUOUS', NULL) AS anomaly_reason_code,
       if(group_size > 1, 'MERGED', NULL) AS b_classification
FROM current_accounts
JOIN (SELECT account_id, min(other) AS master_id FROM reached GROUP BY 1) USING (account_id)
WINDOW same_master AS (
    PARTITION BY master_id ORDER BY changed_at DESC, record_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
