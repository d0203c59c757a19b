-- uses: gold_listings
WITH bounded AS (
    SELECT *, (pos_reviews + neg_reviews)::DOUBLE AS n, neg_reviews / n AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            AS negative_bound
    FROM gold_listings WHERE neg_reviews >= 1
)
SELECT listing_id,
    row_number() OVER (ORDER BY round(negative_bound, 9) DESC, listing_id)::INTEGER
        AS criticism_rank,
    neighbourhood, review_scores_rating, pos_reviews, neg_reviews, negative_bound
FROM bounded QUALIFY criticism_rank <= 100
