-- uses: licensed_listings
SELECT listing_id, availability_365, price_per_night, my_est_annual_revenue FROM licensed_listings
