-- uses: licensed_listings, review_versions, text_labels
WITH stored AS (
    SELECT DISTINCT ON (review_id) listing_id, sentiment_label
    FROM review_versions JOIN text_labels USING (processed_comments)
    ORDER BY snapshot_date = (SELECT max(snapshot_date) FROM reviews_raw),
        review_date DESC NULLS FIRST, listing_id, reviewer_id, processed_comments
)
SELECT listing_id, license_status, my_est_annual_revenue, count(sentiment_label) AS total_reviews,
    count(*) FILTER (sentiment_label = 'Positive') AS pos_reviews,
    count(*) FILTER (sentiment_label = 'Negative') AS neg_reviews
FROM licensed_listings LEFT JOIN stored USING (listing_id)
GROUP BY ALL
