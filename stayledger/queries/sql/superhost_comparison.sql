-- uses: gold_listings
SELECT host_is_superhost, host_response_time, count(*) AS listings,
    avg(try_cast(regexp_extract(host_acceptance_rate, '^([0-9]{1,3})%$', 1) AS INTEGER))
        AS avg_acceptance,
    avg(price_per_night) AS avg_price,
    avg(review_scores_rating) FILTER (isfinite(review_scores_rating)) AS avg_rating,
    sum(pos_reviews) / nullif(sum(total_reviews), 0) AS positive_share,
    sum(neg_reviews) / nullif(sum(total_reviews), 0) AS negative_share
FROM gold_listings GROUP BY ALL
