-- Each non-empty record with its file's header and its own unquoted fields, empty ones being null.
-- In `fields`, the word NULL is null as well.
SELECT *, [nullif(t, 'NULL') FOR t IN texts] AS fields
FROM (
    SELECT record_id, file_id, snapshot_date, file_name, record_text,
        snapshot_date = (SELECT max(snapshot_date) FROM feed_files) AS is_latest,
        string_split(lower(header_text), ',') AS header,
        [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM feed_records JOIN feed_files USING (file_id)
    WHERE record_text <> ''
)
