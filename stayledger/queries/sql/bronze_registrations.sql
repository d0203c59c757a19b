-- uses: loaded_registrations
SELECT * EXCLUDE (snapshot_date) FROM loaded_registrations
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_files)
