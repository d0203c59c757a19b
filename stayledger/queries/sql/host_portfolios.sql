-- uses: gold_listings
SELECT host_id, count(*) AS listings,
    count(*) FILTER (license_status = 'Active') AS active_listings,
    count(DISTINCT neighbourhood) AS neighbourhoods,
    coalesce(sum(my_est_annual_revenue), 0) AS est_revenue,
    sum(total_reviews)::BIGINT AS total_reviews, sum(pos_reviews)::BIGINT AS pos_reviews,
    sum(neg_reviews)::BIGINT AS neg_reviews,
    list(listing_id ORDER BY my_est_annual_revenue DESC, listing_id)[1] AS top_listing_id
FROM gold_listings WHERE host_id IS NOT NULL GROUP BY host_id
