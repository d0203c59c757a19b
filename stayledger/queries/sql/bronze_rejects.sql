-- uses: checked_records
SELECT record_id, snapshot_date, file_name, if(ragged, 'width', 'type') AS reason,
    if(ragged, NULL, bad_column) AS bad_column, record_text
FROM checked_records
WHERE ragged OR bad_column IS NOT NULL
