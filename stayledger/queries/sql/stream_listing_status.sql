-- uses: licensed_listings
SELECT listing_id, scraped_date, neighbourhood, price_per_night, str_license, license_type,
    license_status, my_est_annual_revenue
FROM licensed_listings
