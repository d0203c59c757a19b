-- uses: latest_listing
SELECT * EXCLUDE (last_scraped) FROM latest_listing
