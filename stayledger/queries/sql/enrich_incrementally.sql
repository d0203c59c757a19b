SELECT DISTINCT ON (id) id, snapshot_date, count(*) AS versions
FROM reviews_raw GROUP BY id, snapshot_date ORDER BY snapshot_date
