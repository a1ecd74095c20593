-- uses: silver_reviews
SELECT sku, count(*) AS review_count, count(*) FILTER (is_verified_purchase) AS verified_count,
       coalesce(sum(stars) FILTER (is_verified_purchase), 0)::BIGINT AS verified_star_sum
FROM silver_reviews
WHERE sku IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY sku
