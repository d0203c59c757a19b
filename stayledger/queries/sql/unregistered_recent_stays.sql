-- uses: licensed_listings, silver_reviews
SELECT listing_id, host_id, neighbourhood, license_type, minimum_nights, my_est_annual_revenue,
    count(*) AS recent_reviews, max(review_date) AS last_review_date
FROM licensed_listings JOIN silver_reviews USING (listing_id)
WHERE license_status = 'Inactive'
    AND (SELECT max(snapshot_date) FROM reviews_raw) - review_date BETWEEN 0 AND 364
GROUP BY ALL
