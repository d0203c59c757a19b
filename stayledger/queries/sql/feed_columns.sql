-- The columns that are loaded from each feed. A column without a type is text.
SELECT file_name, place, split_part(spec, ':', 1) AS name, split_part(spec, ':', 2) AS kind
FROM (VALUES
    ('listings.csv.gz', [
        'id:bigint', 'listing_url', 'last_scraped', 'name', 'host_id:bigint', 'host_name',
        'host_since:date', 'host_response_time', 'host_response_rate', 'host_acceptance_rate',
        'host_is_superhost', 'host_total_listings_count:bigint', 'neighbourhood_cleansed',
        'latitude:double', 'longitude:double', 'property_type', 'room_type',
        'accommodates:bigint', 'bathrooms:bigint', 'bedrooms:bigint', 'beds:bigint', 'price',
        'minimum_nights:bigint', 'maximum_nights:bigint', 'availability_30:bigint',
        'availability_60:bigint', 'availability_90:bigint', 'availability_365:bigint',
        'number_of_reviews:bigint', 'availability_eoy:bigint', 'estimated_occupancy_l365d:bigint',
        'estimated_revenue_l365d:bigint', 'review_scores_rating:double',
        'review_scores_cleanliness:double', 'review_scores_communication:double',
        'review_scores_location:double', 'license']),
    ('reviews.csv.gz', [
        'listing_id:bigint', 'id:bigint', 'date', 'reviewer_id:bigint', 'reviewer_name',
        'comments']),
    ('short-term-rental-registrations-data.csv', [
        '_id:bigint', 'operator_registration_number', 'address', 'unit', 'postal_code',
        'property_type', 'ward_number:bigint', 'ward_name'])
) feeds(file_name, specs), unnest(specs) WITH ORDINALITY AS listed(spec, place)
