-- uses: split_records, loaded_listings
WITH latest AS (
    SELECT max(snapshot_date) AS snapshot_date FROM feed_files WHERE file_name = 'calendar.csv.gz'
), listings_raw AS (
    SELECT loaded_listings.* FROM loaded_listings JOIN latest USING (snapshot_date)
), texts AS (
    SELECT fields[list_position(header, 'listing_id')] AS id,
        fields[list_position(header, 'date')] AS day,
        fields[list_position(header, 'available')] AS available,
        trim(translate(fields[list_position(header, 'price')], '$,', ''), ' ') AS amount
    FROM split_records JOIN latest USING (snapshot_date) WHERE file_name = 'calendar.csv.gz'
), parsed AS (
    SELECT try_cast(try_cast(id AS DECIMAL(38, 0)) AS BIGINT) AS listing_id,
        try_cast(day AS DATE) AS night, available,
        CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(amount AS DECIMAL(10, 2)) END AS price
    FROM texts
    WHERE available IN ('t', 'f') AND regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND day NOT LIKE '0000%'
), kept AS (
    SELECT DISTINCT ON (listing_id, night) * FROM parsed
    WHERE listing_id IS NOT NULL AND night IS NOT NULL
    ORDER BY available, price NULLS LAST
)
SELECT neighbourhood, night, count(*) AS listings, count(*) FILTER (available = 'f') AS unavailable,
    unavailable / count(*) AS occupancy,
    coalesce(sum(price) FILTER (available = 'f'), 0) AS est_revenue,
    avg(price) FILTER (available = 't') AS avg_open_price
FROM kept LEFT JOIN ({silver_listings}) USING (listing_id)
GROUP BY neighbourhood, night
