-- uses: silver_ec_orders, silver_pos_transactions, clicks, calendar_days
WITH claims(day, origin, claimed, taxless, confirmed) AS (
    SELECT placed_ts::DATE, 'web', subtotal_excl_tax, subtotal_excl_tax, confirmed_subtotal
    FROM silver_ec_orders
    UNION ALL
    SELECT txn_ts::DATE, 'store', total_incl_tax, amount_excl_tax, confirmed_excl_tax
    FROM silver_pos_transactions
    UNION ALL
    SELECT ts::DATE, 'ad', asking_price, asking_price, 0
    FROM clicks JOIN listings USING (site, listing_id)
    WHERE site = 'CLASSIFIED' AND kind = 'SELLER_SOLD'
), sums AS (
    SELECT campaign_phase, sum(claimed) AS claimed_revenue,
           sum(claimed) FILTER (origin = 'ad') AS seller_declared_sales,
           sum(claimed - taxless) AS store_tax,
           sum(taxless - confirmed) FILTER (origin = 'web') AS cancelled_web_orders,
           sum(taxless - confirmed) FILTER (origin = 'store') AS cancelled_receipts,
           sum(confirmed) AS confirmed_revenue
    FROM claims JOIN calendar_days USING (day)
    GROUP BY campaign_phase
)
SELECT campaign_phase, coalesce(COLUMNS(* EXCLUDE campaign_phase), 0)::DECIMAL(28, 2) FROM sums
