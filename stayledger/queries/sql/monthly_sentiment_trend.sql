-- uses: gold_review_sentiment, silver_listings
WITH monthly AS (
    SELECT neighbourhood, date_trunc('month', review_date)::DATE AS review_month,
        count(*) AS reviews,
        count(*) FILTER (sentiment_label = 'Positive') AS pos_reviews,
        count(*) FILTER (sentiment_label = 'Negative') AS neg_reviews,
        avg(sentiment_score::DECIMAL(5, 4)) FILTER (detected_lang = 'en') AS avg_score
    FROM gold_review_sentiment JOIN silver_listings USING (listing_id)
    WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(earlier.reviews, 0) AS reviews_year_before
FROM monthly m
LEFT JOIN monthly earlier ON m.neighbourhood IS NOT DISTINCT FROM earlier.neighbourhood
    AND m.review_month = earlier.review_month + INTERVAL 1 YEAR
