-- uses: licensed_listings
SELECT listing_id, str_license, license_type, license_status FROM licensed_listings
