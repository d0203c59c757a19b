SELECT * FROM listings_raw WHERE price <> ''
