-- uses: silver_reviews, text_languages
SELECT review_id, detected_lang, hits
FROM silver_reviews JOIN text_languages ON text = processed_comments
