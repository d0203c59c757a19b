-- uses: loaded_reviews
SELECT * FROM loaded_reviews
