-- uses: checked_records
SELECT record_id, snapshot_date, record_text FROM checked_records
WHERE file_name = 'listings.csv.gz' AND bad_column IS NULL
