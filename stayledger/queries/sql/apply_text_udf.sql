-- uses: silver_reviews
WITH reviews_raw AS (SELECT review_id AS id, processed_comments AS comments FROM silver_reviews)
SELECT review_id, detected_lang AS lang, sentiment_score AS score FROM ({custom_text_scorer})
