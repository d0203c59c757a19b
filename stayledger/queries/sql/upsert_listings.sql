-- uses: delivered_listings, silver_listings
WITH ranked AS (
    SELECT listing_id, snapshot_date,
        rank() OVER (PARTITION BY listing_id ORDER BY last_scraped DESC NULLS FIRST, cleaned)
            AS place
    FROM delivered_listings
), writes AS (
    SELECT * FROM ranked
    QUALIFY coalesce(place < min(place) OVER (PARTITION BY listing_id ORDER BY snapshot_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT s.listing_id, scraped_date, price_per_night, availability_365, str_license, license_type,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_changed, count(*) - 1 AS updates
FROM silver_listings s JOIN writes w ON s.listing_id IS NOT DISTINCT FROM w.listing_id
GROUP BY ALL
