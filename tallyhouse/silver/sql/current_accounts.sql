-- Each customer account's current record, with what the matching passes compare.
-- uses: normalise_contacts
SELECT r.account_id, r.record_id, changed_at, account_name, loyalty_tier, n.email, n.phone,
       nullif(trim(loyalty_card_number, ' '), '') AS card,
       CASE WHEN regexp_matches(account_name, '[\pL\pN]') AND regexp_matches(address, '[\pL\pN]')
            THEN list_distinct(regexp_extract_all(lower(account_name || ' ' || address),
                '[\pL\pN]+'))
       END AS words
FROM account_records r
JOIN normalise_contacts n USING (record_id)
QUALIFY row_number() OVER (PARTITION BY r.account_id ORDER BY changed_at DESC, record_id DESC) = 1
