SELECT * FROM reviews_raw
