-- uses: checked_reviews
SELECT id, processed_comments FROM checked_reviews WHERE verdict IN ('no_alphanumeric', 'kept')
