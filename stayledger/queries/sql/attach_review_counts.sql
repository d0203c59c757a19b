-- uses: silver_listings, gold_review_sentiment
SELECT listing_id, count(sentiment_label) AS total_reviews,
    count(*) FILTER (sentiment_label = 'Positive') AS pos_reviews,
    count(*) FILTER (sentiment_label = 'Negative') AS neg_reviews
FROM silver_listings LEFT JOIN gold_review_sentiment USING (listing_id)
GROUP BY ALL
