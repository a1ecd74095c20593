-- The true counts that the campaign reach estimates must stay close to.
-- uses: clicks
SELECT tag AS utm_campaign, period_kind, period_label, count(DISTINCT visitor_id) AS visitors
FROM (
    SELECT visitor_id, coalesce(utm_campaign, 'NONE') AS tag,
           unnest(['DAY', 'WEEK', 'ALL']) AS period_kind,
           unnest([ts::DATE::TEXT, date_trunc('week', ts)::DATE::TEXT, 'ALL']) AS period_label
    FROM clicks
    WHERE site = 'SHOP' AND visitor_id IS NOT NULL
)
GROUP BY ALL
