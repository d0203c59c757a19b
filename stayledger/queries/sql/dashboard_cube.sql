-- uses: gold_listings
SELECT grouping(neighbourhood, room_type, license_status)::INTEGER AS rollup_level,
    neighbourhood, room_type, license_status, count(*) AS listings,
        count(DISTINCT host_id) AS hosts,
    avg(price_per_night) AS avg_price, coalesce(sum(my_est_annual_revenue), 0) AS est_revenue,
    sum(total_reviews)::BIGINT AS total_reviews, sum(pos_reviews)::BIGINT AS pos_reviews,
    sum(neg_reviews)::BIGINT AS neg_reviews
FROM gold_listings
GROUP BY CUBE (neighbourhood, room_type, license_status)
HAVING count(*) > 0
