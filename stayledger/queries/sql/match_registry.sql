-- uses: licensed_listings
SELECT listing_id, str_license,
    CASE WHEN license_status = 'Active' THEN str_license END AS registration_number
FROM licensed_listings
