SELECT * FROM reviews_raw
QUALIFY min(snapshot_date) OVER (PARTITION BY id) = max(snapshot_date) OVER ()
