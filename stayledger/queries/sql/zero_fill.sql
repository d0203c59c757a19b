-- uses: silver_listings
SELECT listing_id, count(snapshot_date) AS review_rows
FROM silver_listings LEFT JOIN reviews_raw USING (listing_id) GROUP BY ALL
