SELECT id, 'after' AS moment FROM reviews_raw
