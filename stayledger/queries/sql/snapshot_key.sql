SELECT snapshot_date || '/' || file_name AS snapshot_key, count(*) AS records
FROM feed_files JOIN feed_records USING (file_id) WHERE record_text <> '' GROUP BY ALL
