-- uses: review_versions, text_labels
SELECT DISTINCT ON (review_id) * EXCLUDE (snapshot_date), snapshot_date AS scored_on
FROM review_versions JOIN text_labels USING (processed_comments)
ORDER BY snapshot_date, review_date DESC NULLS FIRST, listing_id, reviewer_id, processed_comments
