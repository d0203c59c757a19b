-- uses: checked_listings
SELECT id, price, price_per_night FROM checked_listings
