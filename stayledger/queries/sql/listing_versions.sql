-- uses: checked_listings
-- Every usable scrape; `cleaned` is its silver row, and structs sort field by field, nulls last.
SELECT id AS listing_id, last_scraped, snapshot_date,
    struct_pack(
        listing_id := id,
        listing_url, scraped_date, name, host_id, host_name, host_since, host_response_time,
        host_response_rate, host_acceptance_rate, host_is_superhost, host_total_listings_count,
        neighbourhood := neighbourhood_cleansed, latitude, longitude, property_type, room_type,
        accommodates, bathrooms, bedrooms, beds, price_per_night, minimum_nights, maximum_nights,
        availability_30, availability_60, availability_90, availability_365, number_of_reviews,
        availability_eoy, estimated_occupancy_l365d, estimated_revenue_l365d,
        review_scores_rating, review_scores_cleanliness, review_scores_communication,
        review_scores_location, str_license, license_type
    ) AS cleaned
FROM checked_listings
WHERE price_per_night IS NOT NULL AND NOT bad_date
