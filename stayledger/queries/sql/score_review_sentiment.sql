-- uses: silver_reviews, text_scores
SELECT review_id, rated_words, compound
FROM silver_reviews JOIN text_scores ON text = processed_comments
