-- uses: checked_reviews
SELECT review_id, processed_comments, verdict,
    verdict = 'kept' AND NOT contains(processed_comments, chr(10)) AS kept_single_line
FROM checked_reviews
