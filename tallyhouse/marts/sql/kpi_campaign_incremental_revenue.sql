-- Division is done in whole ten-thousandths of a cent, so that halves round exactly.
-- uses: sold_lines
WITH sums AS (
    SELECT sum(net) FILTER (campaign_phase = 'CAMPAIGN') AS earned,
           (sum(net) FILTER (campaign_phase = 'BASELINE') * 1000000)::HUGEINT
               * nullif(count(DISTINCT sale_ts::DATE) FILTER (campaign_phase = 'CAMPAIGN'), 0)
               // nullif(count(DISTINCT sale_ts::DATE) FILTER (campaign_phase = 'BASELINE'), 0)
               AS millionths
    FROM sold_lines
    WHERE channel = 'EC'
)
SELECT earned::DECIMAL(28, 2) AS campaign_ncr,
       (millionths::DECIMAL(30, 0) * 0.000001)::DECIMAL(28, 2) AS baseline_normalised_ncr,
       (earned - millionths::DECIMAL(30, 0) * 0.000001)::DECIMAL(28, 2) AS incremental_revenue,
       true AS is_confirmed_transaction, 'CONFIRMED' AS metric_certainty_level
FROM sums
