-- uses: licensed_listings
SELECT * FROM licensed_listings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
