-- uses: checked_listings
SELECT id, license, str_license FROM checked_listings
