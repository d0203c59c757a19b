-- uses: gold_review_sentiment, silver_listings
WITH means AS (
    SELECT listing_id, avg(sentiment_score::DECIMAL(5, 4)) AS sentiment FROM gold_review_sentiment
    WHERE detected_lang = 'en' GROUP BY ALL HAVING count(*) >= 3
), ratings AS (
    SELECT rating_column, rating, sentiment
    FROM (SELECT sentiment, COLUMNS('^review_scores') FROM silver_listings JOIN means
        USING (listing_id))
    UNPIVOT (rating FOR rating_column IN (COLUMNS('^review_scores')))
    WHERE isfinite(rating)
), wanted AS (
    SELECT 'review_scores_' || unnest(['rating', 'cleanliness', 'communication', 'location'])
        AS rating_column
)
SELECT rating_column, count(rating) AS listings, avg(rating) AS avg_rating,
    avg(sentiment) AS avg_sentiment,
    CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT sentiment) > 1
         THEN corr(rating, sentiment) END AS correlation
FROM wanted LEFT JOIN ratings USING (rating_column) GROUP BY ALL
