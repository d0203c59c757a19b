-- uses: loaded_reviews
WITH exports AS (
    SELECT snapshot_date FROM feed_files WHERE file_name = 'reviews.csv.gz'
), earliest AS (
    WITH reviews_raw AS (
        FROM loaded_reviews WHERE snapshot_date = (SELECT min(snapshot_date) FROM exports))
    FROM ({gold_review_sentiment})
), latest AS (
    WITH reviews_raw AS (
        FROM loaded_reviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM exports))
    FROM ({gold_review_sentiment})
)
SELECT coalesce(e.review_id, l.review_id) AS review_id,
    CASE WHEN e.processed_comments IS NULL THEN 'inserted'
         WHEN l.processed_comments IS NULL THEN 'deleted'
         WHEN e.processed_comments <> l.processed_comments THEN 'rescored'
         WHEN e IS DISTINCT FROM l THEN 'updated'
         ELSE 'kept' END AS action,
    e.sentiment_label AS old_label, e.sentiment_score AS old_score,
    l.sentiment_label AS new_label, l.sentiment_score AS new_score
FROM earliest e FULL JOIN latest l ON e.review_id IS NOT DISTINCT FROM l.review_id
