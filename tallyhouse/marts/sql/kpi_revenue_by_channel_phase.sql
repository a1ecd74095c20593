-- uses: sold_lines
SELECT coalesce(l.channel, 'ALL') AS channel, campaign_phase,
       sum(gross)::DECIMAL(28, 2) AS gsv, sum(net)::DECIMAL(28, 2) AS ncr,
       true AS is_confirmed_transaction, 'CONFIRMED' AS metric_certainty_level
FROM sold_lines l
WHERE campaign_phase IS NOT NULL
GROUP BY campaign_phase, ROLLUP (l.channel)
