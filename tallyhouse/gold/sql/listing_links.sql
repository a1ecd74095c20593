-- The product, risk tier and customer that each classified ad leads to.
-- uses: match_listing_titles, silver_seller_trust, link_hashed_accounts
SELECT listing_id, sha256(if(b_classification = 'MATCHED', m.sku, NULL)) AS product_key,
       sha256(trust_tier) AS seller_risk_tier_key, sha256(customer_id) AS seller_customer_key
FROM match_listing_titles m
JOIN listings USING (listing_id)
LEFT JOIN silver_seller_trust USING (seller_id)
LEFT JOIN link_hashed_accounts ON account_id = seller_id
