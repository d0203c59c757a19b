-- uses: licensed_listings
SELECT neighbourhood, license_type, license_status, count(*) AS listings,
    count(DISTINCT host_id) AS hosts, coalesce(sum(my_est_annual_revenue), 0) AS est_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood) AS listing_share
FROM licensed_listings GROUP BY neighbourhood, license_type, license_status
