-- uses: split_records
SELECT
    texts[list_position(header, 'listing_id')] AS listing_id,
    texts[list_position(header, 'id')] AS id,
    texts[list_position(header, 'date')] AS date,
    texts[list_position(header, 'reviewer_id')] AS reviewer_id,
    texts[list_position(header, 'reviewer_name')] AS reviewer_name,
    texts[list_position(header, 'comments')] AS comments
FROM split_records WHERE is_latest AND file_name = 'reviews.csv.gz'
