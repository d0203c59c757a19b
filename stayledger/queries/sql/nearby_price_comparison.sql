-- uses: mapped_listings
-- By brute force, which is only fit for checking small tables.
WITH points AS (
    SELECT listing_id, room_type, latitude, longitude, price_per_night FROM mapped_listings
    WHERE listing_id IS NOT NULL AND room_type IS NOT NULL
), nearest AS (
    SELECT a.listing_id, b.listing_id AS other, b.price_per_night AS other_price,
        floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT AS metres
    FROM points a JOIN points b ON a.room_type = b.room_type AND a.listing_id <> b.listing_id
    WHERE metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY metres, other) <= 5
)
SELECT listing_id, price_per_night, count(other)::INTEGER AS comparables,
    first(other ORDER BY metres, other) AS nearest_listing_id, min(metres) AS nearest_metres,
    avg(other_price) AS comparable_price
FROM points LEFT JOIN nearest USING (listing_id) GROUP BY ALL
