-- uses: silver_reviews, text_scores
SELECT review_id, processed_comments, rated_words, compound
FROM silver_reviews JOIN text_scores ON text = processed_comments
