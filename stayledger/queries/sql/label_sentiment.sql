-- uses: gold_review_sentiment
SELECT review_id, detected_lang, sentiment_score, sentiment_label FROM gold_review_sentiment
