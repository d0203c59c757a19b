-- uses: silver_listings, silver_reviews
SELECT listing_id, number_of_reviews AS stated_reviews, coalesce(loaded, 0) AS found_reviews,
    CASE WHEN listing_id NOT IN (SELECT id FROM listings_raw WHERE id IS NOT NULL)
             THEN 'unknown_listing'
         WHEN price_per_night IS NULL THEN 'dropped_listing'
         ELSE coalesce(['fewer', 'equal', 'more'][sign(found_reviews - stated_reviews::HUGEINT) +
             2],
                       'not_stated') END AS status
FROM silver_listings
FULL JOIN (SELECT listing_id, count(*) AS loaded FROM silver_reviews GROUP BY ALL)
    USING (listing_id)
WHERE listing_id IS NOT NULL
