-- uses: silver_reviews
WITH gaps AS (
    SELECT *, review_date - lag(review_date) OVER (PARTITION BY listing_id ORDER BY review_date)
        AS gap
    FROM silver_reviews WHERE listing_id IS NOT NULL AND review_date IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 180) OVER (PARTITION BY listing_id ORDER BY review_date)
        AS n
    FROM gaps
)
SELECT listing_id, n::INTEGER AS spell_number, min(review_date) AS first_review,
    max(review_date) AS last_review, count(*) AS reviews, count(DISTINCT reviewer_id) AS guests
FROM numbered GROUP BY ALL
