-- uses: loaded_reviews
SELECT * EXCLUDE (snapshot_date) FROM loaded_reviews
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_files)
