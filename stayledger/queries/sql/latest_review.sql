-- uses: review_versions
SELECT DISTINCT ON (review_id) * EXCLUDE (snapshot_date)
FROM review_versions
ORDER BY review_date DESC NULLS FIRST, listing_id, reviewer_id, processed_comments
