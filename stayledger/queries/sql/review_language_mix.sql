-- uses: gold_review_sentiment
SELECT *, reviews / sum(reviews) OVER (PARTITION BY review_year) AS year_share
FROM (
    SELECT year(review_date)::INTEGER AS review_year, detected_lang, count(*) AS reviews,
        count(DISTINCT listing_id) AS listings, avg(length(processed_comments)) AS avg_length
    FROM gold_review_sentiment GROUP BY ALL
)
