-- uses: bronze_listings, bronze_reviews, bronze_registrations
WITH listings_raw AS (SELECT *, NULL AS snapshot_date FROM bronze_listings),
    reviews_raw AS (SELECT *, NULL AS snapshot_date FROM bronze_reviews),
    str_reg_raw AS (FROM bronze_registrations),
stored(table_name, ids) AS (
    SELECT 'bronze_listings', list(id) FROM listings_raw
    UNION ALL SELECT 'bronze_reviews', list(id) FROM reviews_raw
    UNION ALL SELECT 'bronze_registrations', list(_id) FROM str_reg_raw
    UNION ALL SELECT 'silver_listings', list(listing_id) FROM ({silver_listings})
    UNION ALL SELECT 'silver_reviews', list(review_id) FROM ({silver_reviews})
    UNION ALL SELECT 'silver_registrations', list(_id) FROM ({silver_registrations})
)
SELECT table_name, coalesce(len(ids), 0) AS row_count,
    coalesce(list_unique(ids), 0)::BIGINT AS distinct_ids,
    coalesce(list_sum(ids), 0)::DECIMAL(38, 0) AS id_sum
FROM stored
