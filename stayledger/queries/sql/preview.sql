SELECT * FROM reviews_raw ORDER BY ALL LIMIT 10
