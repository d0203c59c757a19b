-- uses: licensed_listings
SELECT neighbourhood,
    row_number() OVER (PARTITION BY neighbourhood
                       ORDER BY my_est_annual_revenue DESC, listing_id)::INTEGER AS revenue_rank,
    listing_id, host_id, room_type, price_per_night, license_status, my_est_annual_revenue
FROM licensed_listings WHERE my_est_annual_revenue IS NOT NULL
QUALIFY revenue_rank <= 10
