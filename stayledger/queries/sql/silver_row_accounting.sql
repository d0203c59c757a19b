-- uses: silver_listings, silver_reviews, silver_registrations
SELECT 'listings_raw' AS table_name,
    unnest(['no_price', 'unreadable', 'superseded', 'kept']) AS outcome,
    unnest([
        count(*) FILTER (coalesce(price, '') = ''),
        count(*) FILTER (price <> '' AND (bad_price OR bad_date)),
        (SELECT count(*) FROM listing_versions) - (SELECT count(*) FROM silver_listings),
        (SELECT count(*) FROM silver_listings)]) AS row_count
FROM checked_listings
UNION ALL
SELECT 'reviews_raw',
    unnest(['null_text', 'placeholder', 'no_alphanumeric', 'unreadable', 'superseded', 'kept']),
    unnest([
        count(*) FILTER (verdict = 'null_text'),
        count(*) FILTER (verdict = 'placeholder'),
        count(*) FILTER (verdict = 'no_alphanumeric'),
        count(*) FILTER (verdict = 'kept' AND bad_date),
        (SELECT count(*) FROM review_versions) - (SELECT count(*) FROM silver_reviews),
        (SELECT count(*) FROM silver_reviews)])
FROM checked_reviews
UNION ALL
SELECT 'str_reg_raw', unnest(['superseded', 'kept']),
    unnest([(SELECT count(*) FROM str_reg_raw) - count(*), count(*)])
FROM silver_registrations
