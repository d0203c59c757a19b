-- uses: delivered_listings
WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM listings_raw GROUP BY snapshot_date QUALIFY previous IS NOT NULL
), earlier AS (
    SELECT s.snapshot_date, listing_id, cleaned.price_per_night AS old_price,
        cleaned.str_license AS old_license
    FROM steps s JOIN delivered_listings d ON d.snapshot_date = previous
), later AS (
    SELECT snapshot_date, listing_id, cleaned.price_per_night AS new_price,
        cleaned.str_license AS new_license
    FROM steps JOIN delivered_listings USING (snapshot_date)
)
SELECT snapshot_date, listing_id,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    old_price, new_price, old_license, new_license
FROM earlier FULL JOIN later USING (snapshot_date, listing_id)
WHERE listing_id IS NOT NULL
    AND (old_price IS DISTINCT FROM new_price OR old_license IS DISTINCT FROM new_license)
