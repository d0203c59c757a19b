-- uses: checked_listings
SELECT id, license, license_type FROM checked_listings
