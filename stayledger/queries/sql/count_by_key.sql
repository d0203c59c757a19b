-- uses: silver_reviews
SELECT listing_id, count(*) AS total_reviews_processed FROM silver_reviews GROUP BY ALL
