-- uses: gold_review_sentiment
SELECT review_id, detected_lang AS lang, sentiment_score AS score FROM gold_review_sentiment
