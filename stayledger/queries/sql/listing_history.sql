-- uses: checked_listings
WITH daily AS (
    SELECT DISTINCT ON (id, scraped_date) id AS listing_id, scraped_date, price_per_night,
        str_license
    FROM checked_listings
    WHERE id IS NOT NULL AND scraped_date IS NOT NULL AND price_per_night IS NOT NULL
    ORDER BY price_per_night, str_license
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_date)
        - row_number() OVER (PARTITION BY listing_id, price_per_night, str_license
                             ORDER BY scraped_date) AS run
    FROM daily
)
SELECT listing_id, min(scraped_date) AS valid_from,
    lead(min(scraped_date)) OVER (PARTITION BY listing_id ORDER BY min(scraped_date)) AS valid_to,
    price_per_night, str_license, count(*) AS scrape_days
FROM runs GROUP BY listing_id, price_per_night, str_license, run
