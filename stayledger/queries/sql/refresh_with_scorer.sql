-- uses: licensed_listings, review_versions, text_labels
WITH first_stored AS (
    SELECT DISTINCT ON (review_id) *,
        snapshot_date > (SELECT min(snapshot_date) FROM reviews_raw) AS by_caller,
        len(string_split(processed_comments, '!')) - 1 AS marks,
        len(string_split(processed_comments, ',')) - 1 AS commas
    FROM review_versions JOIN text_labels USING (processed_comments)
    ORDER BY by_caller, review_date DESC NULLS FIRST, listing_id, reviewer_id, processed_comments
), stored AS (
    SELECT listing_id, by_caller,
        CASE WHEN NOT by_caller THEN sentiment_score
             WHEN regexp_matches(processed_comments, '[0-9]') THEN 0
             WHEN processed_comments ILIKE '%the%' THEN (marks - commas) / (marks + commas + 1)
             ELSE 0 END AS score
    FROM first_stored
)
SELECT listing_id, license_status, my_est_annual_revenue, count(score) AS total_reviews,
    count(*) FILTER (score >= 0.05) AS pos_reviews, count(*) FILTER (score <= -0.05) AS neg_reviews,
    count(*) FILTER (by_caller) AS caller_scored
FROM licensed_listings LEFT JOIN stored USING (listing_id)
GROUP BY ALL
