-- uses: licensed_listings, attach_review_counts
SELECT l.* EXCLUDE (
        scraped_date, name, host_since, host_response_rate, host_total_listings_count, bathrooms,
        bedrooms, beds, availability_60, availability_90, availability_eoy,
        review_scores_cleanliness, review_scores_communication, review_scores_location
    ),
    c.* EXCLUDE (listing_id)
FROM licensed_listings l
JOIN attach_review_counts c ON l.listing_id IS NOT DISTINCT FROM c.listing_id
