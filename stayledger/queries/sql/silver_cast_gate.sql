-- uses: checked_listings, checked_reviews
SELECT *, count(*) AS row_count
FROM (
    SELECT 'listings_raw', 'price', price FROM checked_listings WHERE bad_price
    UNION ALL SELECT 'listings_raw', 'last_scraped',
        last_scraped FROM checked_listings WHERE bad_date
    UNION ALL SELECT 'reviews_raw', 'date', date FROM checked_reviews WHERE bad_date
) junk(table_name, column_name, raw_value)
GROUP BY ALL
