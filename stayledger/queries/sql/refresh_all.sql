-- uses: bronze_listings, bronze_reviews, bronze_registrations
WITH listings_raw AS (SELECT *, NULL AS snapshot_date FROM bronze_listings),
    reviews_raw AS (SELECT *, NULL AS snapshot_date FROM bronze_reviews),
    str_reg_raw AS (FROM bronze_registrations)
SELECT * FROM ({gold_listings})
