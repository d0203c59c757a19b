-- uses: gold_review_sentiment
SELECT DISTINCT listing_id, review_date,
    count(*) OVER (PARTITION BY listing_id, review_date) AS day_reviews,
    count(*) OVER recent AS reviews_90d,
    count(*) FILTER (sentiment_label = 'Negative') OVER recent AS neg_reviews_90d,
    neg_reviews_90d / reviews_90d AS negative_share_90d,
    count(*) OVER (PARTITION BY listing_id ORDER BY review_date) AS reviews_to_date
FROM gold_review_sentiment
WHERE listing_id IS NOT NULL AND review_date IS NOT NULL
WINDOW recent AS (PARTITION BY listing_id ORDER BY review_date RANGE INTERVAL 89 DAY PRECEDING)
