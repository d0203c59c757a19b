-- uses: checked_reviews
SELECT id, date, review_date FROM checked_reviews
