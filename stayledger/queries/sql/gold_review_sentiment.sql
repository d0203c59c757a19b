-- uses: silver_reviews, text_labels
SELECT * FROM silver_reviews JOIN text_labels USING (processed_comments)
