-- uses: gold_review_sentiment
SELECT * EXCLUDE (sentiment_label) FROM gold_review_sentiment
