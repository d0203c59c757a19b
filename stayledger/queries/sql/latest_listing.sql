-- uses: listing_versions
SELECT cleaned.*, last_scraped
FROM (
    SELECT DISTINCT ON (listing_id) * FROM listing_versions
    ORDER BY last_scraped DESC NULLS FIRST, cleaned
)
