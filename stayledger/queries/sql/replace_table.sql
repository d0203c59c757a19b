SELECT DISTINCT * FROM listings_raw
