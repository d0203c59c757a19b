-- uses: header_columns, split_records
WITH numbered AS (
    SELECT file_id, fields,
        row_number() OVER (PARTITION BY file_id ORDER BY record_id)::INTEGER AS record_number
    FROM split_records
)
SELECT snapshot_date, file_name, record_number, column_position, column_name,
    fields[column_position] AS field_value
FROM numbered JOIN header_columns USING (file_id)
WHERE record_number
    <= if(file_name IN ('calendar.csv.gz', 'short-term-rental-registrations-data.csv'), 10, 5)
