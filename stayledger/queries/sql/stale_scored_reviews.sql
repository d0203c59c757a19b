-- uses: gold_sentiment_incremental, gold_review_sentiment
SELECT s.review_id, scored_on, s.sentiment_label AS stored_label, s.sentiment_score AS stored_score,
    c.sentiment_label AS current_label, c.sentiment_score AS current_score,
    stored_label <> current_label AS label_changed
FROM gold_sentiment_incremental s
JOIN gold_review_sentiment c ON s.review_id IS NOT DISTINCT FROM c.review_id
WHERE s.processed_comments <> c.processed_comments
