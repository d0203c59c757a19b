-- uses: checked_reviews, silver_listings
SELECT neighbourhood, date_trunc('week', review_date)::DATE AS week_start, count(*) AS row_count,
    count(DISTINCT id) AS reviews
FROM checked_reviews JOIN silver_listings USING (listing_id)
WHERE id IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
