SELECT * FROM reviews_raw WHERE comments IS NOT NULL
