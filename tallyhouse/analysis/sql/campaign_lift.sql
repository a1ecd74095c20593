-- uses: sold_lines
SELECT d.campaign_phase, count(DISTINCT day)::INT AS calendar_days,
       coalesce(sum(net), 0)::DECIMAL(28, 2) AS ncr, ncr / count(DISTINCT day) AS ncr_per_day,
       ncr_per_day / nullif(first_value(ncr_per_day) OVER (ORDER BY min(day)), 0) AS lift_ratio
FROM calendar_days d
LEFT JOIN sold_lines ON sale_ts::DATE = day
WHERE day <= '2024-09-14'
GROUP BY d.campaign_phase
