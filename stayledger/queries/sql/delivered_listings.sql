-- uses: listing_versions
-- The best version of each listing within each delivery.
SELECT DISTINCT ON (snapshot_date, listing_id) * FROM listing_versions
ORDER BY last_scraped DESC NULLS FIRST, cleaned
