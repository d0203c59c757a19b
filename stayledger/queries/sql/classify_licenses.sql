-- uses: checked_listings
SELECT license, str_license, license_type, count(*) AS row_count FROM checked_listings GROUP BY ALL
