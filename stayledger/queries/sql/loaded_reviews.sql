-- uses: checked_records
-- The loadable reviews of every delivery.
SELECT
    v['listing_id']::DECIMAL(38, 0)::BIGINT AS listing_id,
    v['id']::DECIMAL(38, 0)::BIGINT AS id,
    v['date'] AS date,
    v['reviewer_id']::DECIMAL(38, 0)::BIGINT AS reviewer_id,
    v['reviewer_name'] AS reviewer_name,
    v['comments'] AS comments,
    snapshot_date
FROM checked_records
WHERE file_name = 'reviews.csv.gz' AND bad_column IS NULL AND NOT ragged
