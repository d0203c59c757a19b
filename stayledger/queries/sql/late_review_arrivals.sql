-- uses: checked_reviews
WITH deliveries AS (
    SELECT snapshot_date, count(*) AS row_count, count(DISTINCT id) AS ids,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM reviews_raw GROUP BY snapshot_date
), arrivals AS (
    SELECT DISTINCT ON (id) id, snapshot_date, review_date FROM checked_reviews
    WHERE id IS NOT NULL ORDER BY snapshot_date, review_date
)
SELECT snapshot_date, row_count, count(id) AS new_reviews, ids - count(id) AS resent_reviews,
    count(*) FILTER (review_date < previous) AS late_reviews,
    max(previous - review_date) FILTER (review_date < previous)::INTEGER AS max_days_late
FROM deliveries LEFT JOIN arrivals USING (snapshot_date) GROUP BY snapshot_date, row_count, ids
