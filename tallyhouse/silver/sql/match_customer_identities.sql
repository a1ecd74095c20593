-- uses: account_pairs
SELECT account_id, partner AS matched_account_id, score,
       ['LOYALTY_CARD', 'EMAIL', 'PHONE', 'FUZZY'][pass_no] AS match_pass,
       score >= 0.9 AS is_merged
FROM account_pairs
WHERE score >= 0.7
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score DESC, partner, pass_no) = 1
