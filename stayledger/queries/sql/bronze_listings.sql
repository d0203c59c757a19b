-- uses: loaded_listings
SELECT * EXCLUDE (snapshot_date) FROM loaded_listings
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_files)
