-- Each risk signal of each seller as a part of a whole, with its weight.
-- uses: fact_seller_performance_snapshot
SELECT seller_id, unnest([
    {weight: 0.20, part: sum(cancelled_count), whole: sum(order_count)},
    {weight: 0.20, part: sum(late_count), whole: sum(delivered_count)},
    {weight: 0.15, part: sum(complaint_count), whole: sum(order_count)},
    {weight: 0.12, part: sum(duplicate_count), whole: sum(listing_count)},
    {weight: 0.10, part: sum(report_count), whole: sum(listing_count)},
    {weight: 0.10, part: sum(return_count), whole: sum(order_count)},
    {weight: 0.08, part: sum(moderation_count), whole: sum(listing_count)},
    {weight: 0.05, part: sum(chat_count - reply_count), whole: sum(chat_count)}
], recursive := true)
FROM fact_seller_performance_snapshot
GROUP BY seller_id
