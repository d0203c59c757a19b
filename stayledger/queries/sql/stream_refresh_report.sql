-- uses: complete_dates, loaded_listings, loaded_reviews, loaded_registrations
WITH last_date AS (
    SELECT max(snapshot_date) AS snapshot_date FROM complete_dates
), listings_raw AS (
    FROM loaded_listings SEMI JOIN last_date USING (snapshot_date)
), str_reg_raw AS (
    SELECT * EXCLUDE (snapshot_date)
    FROM loaded_registrations SEMI JOIN last_date USING (snapshot_date)
), reviews_raw AS (
    FROM loaded_reviews SEMI JOIN complete_dates USING (snapshot_date)
)
SELECT listing_id, neighbourhood, price_per_night, str_license, license_status,
    my_est_annual_revenue, count(sentiment_label) AS total_reviews,
    count(*) FILTER (sentiment_label = 'Positive') AS pos_reviews,
    count(*) FILTER (sentiment_label = 'Negative') AS neg_reviews
FROM ({licensed_listings}) LEFT JOIN ({gold_sentiment_incremental}) USING (listing_id)
GROUP BY ALL
