-- uses: review_versions
-- The distinct texts to be judged.
SELECT DISTINCT processed_comments AS text FROM review_versions
