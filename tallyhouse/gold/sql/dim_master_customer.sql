-- uses: silver_customer_master, match_customer_identities
SELECT master_id, best_name, count(*) AS account_count,
       first(loyalty_tier ORDER BY changed_at DESC, record_id DESC)
           FILTER (loyalty_tier IS NOT NULL) AS loyalty_tier,
       coalesce(min(score) FILTER (is_merged), 1) AS identity_confidence,
       sha256(master_id) AS master_customer_key
FROM silver_customer_master
JOIN current_accounts USING (account_id)
LEFT JOIN match_customer_identities USING (account_id)
GROUP BY master_id, best_name
