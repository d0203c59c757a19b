-- uses: checked_reviews
SELECT listing_id, review_id, review_date, reviewer_id, processed_comments, snapshot_date
FROM checked_reviews
WHERE verdict = 'kept' AND NOT bad_date
