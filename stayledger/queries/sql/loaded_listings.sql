-- uses: checked_records
-- The loadable listings of every delivery.
SELECT
    v['id']::DECIMAL(38, 0)::BIGINT AS id,
    v['listing_url'] AS listing_url,
    v['last_scraped'] AS last_scraped,
    v['name'] AS name,
    v['host_id']::DECIMAL(38, 0)::BIGINT AS host_id,
    v['host_name'] AS host_name,
    v['host_since']::DATE AS host_since,
    v['host_response_time'] AS host_response_time,
    v['host_response_rate'] AS host_response_rate,
    v['host_acceptance_rate'] AS host_acceptance_rate,
    v['host_is_superhost'] AS host_is_superhost,
    v['host_total_listings_count']::DECIMAL(38, 0)::BIGINT AS host_total_listings_count,
    v['neighbourhood_cleansed'] AS neighbourhood_cleansed,
    v['latitude']::DOUBLE AS latitude,
    v['longitude']::DOUBLE AS longitude,
    v['property_type'] AS property_type,
    v['room_type'] AS room_type,
    v['accommodates']::DECIMAL(38, 0)::BIGINT AS accommodates,
    v['bathrooms']::DECIMAL(38, 0)::BIGINT AS bathrooms,
    v['bedrooms']::DECIMAL(38, 0)::BIGINT AS bedrooms,
    v['beds']::DECIMAL(38, 0)::BIGINT AS beds,
    v['price'] AS price,
    v['minimum_nights']::DECIMAL(38, 0)::BIGINT AS minimum_nights,
    v['maximum_nights']::DECIMAL(38, 0)::BIGINT AS maximum_nights,
    v['availability_30']::DECIMAL(38, 0)::BIGINT AS availability_30,
    v['availability_60']::DECIMAL(38, 0)::BIGINT AS availability_60,
    v['availability_90']::DECIMAL(38, 0)::BIGINT AS availability_90,
    v['availability_365']::DECIMAL(38, 0)::BIGINT AS availability_365,
    v['number_of_reviews']::DECIMAL(38, 0)::BIGINT AS number_of_reviews,
    v['availability_eoy']::DECIMAL(38, 0)::BIGINT AS availability_eoy,
    v['estimated_occupancy_l365d']::DECIMAL(38, 0)::BIGINT AS estimated_occupancy_l365d,
    v['estimated_revenue_l365d']::DECIMAL(38, 0)::BIGINT AS estimated_revenue_l365d,
    v['review_scores_rating']::DOUBLE AS review_scores_rating,
    v['review_scores_cleanliness']::DOUBLE AS review_scores_cleanliness,
    v['review_scores_communication']::DOUBLE AS review_scores_communication,
    v['review_scores_location']::DOUBLE AS review_scores_location,
    v['license'] AS license,
    snapshot_date
FROM checked_records
WHERE file_name = 'listings.csv.gz' AND bad_column IS NULL AND NOT ragged
