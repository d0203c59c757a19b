-- uses: checked_records
WITH typed AS (
    SELECT v, [
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(try_cast(t AS DECIMAL(38, 0)) AS BIGINT) END
        FOR t IN [v['listing_id'], v['id'], v['reviewer_id']]] AS ids
    FROM checked_records WHERE is_latest AND file_name = 'reviews.csv.gz'
)
SELECT ids[1] AS listing_id, ids[2] AS id, v['date'] AS date, ids[3] AS reviewer_id,
    v['reviewer_name'] AS reviewer_name, v['comments'] AS comments
FROM typed
